"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
from hushwire.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def ranking(texts, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in texts if i is not None and terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            rarity = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(rarity(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            scores.append((-score, i))
        yield from ((item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0)


def test_ranking_equals_brute_force(make_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 10)
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "é", "snow☃man", "3", "\x80"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: "".join(pick.choice([w, w.upper()]) + pick.choice(" .\n_") for w in pick.choices(vocabulary, weights, k=n))
    texts = [(3 * i, text(pick.choice([1, 5, 40, 300]))) for i in range(400)]
    texts += [(1, None), (2, ""), (4, "..."), (None, "w1 w2"), *((5 + 3 * i, "w7 w7 rare") for i in range(70)), (-8, "w9")]
    queries = [(i, text(30)) for i in range(25)]
    queries += [(30, None), (31, "!"), (32, "unknown"), (33, "rare"), (34, "Rare w7 w7 É")]
    docs = make_docs(texts).withColumnRenamed("extra", "n")
    asked = docs.sparkSession.createDataFrame(queries, "item_id int, text string")
    got = sorted(map(tuple, ranked_search.search(docs, asked, 50).collect()))
    assert got == sorted(ranking(texts, queries, 50))
    assert ranked_search.search(docs.limit(0), asked, 50).count() == 0
    assert ranked_search.search(docs, asked.limit(0), 50).count() == 0


def test_tree_finds_the_best_columns():
    pick = np.random.default_rng(2)
    for n_terms, n_docs in ((1, 1), (3, 700), (500, 9), (40, 5000)):
        grid = np.where(pick.random((n_terms, n_docs)) < 0.2, pick.integers(1, 50, (n_terms, n_docs)), 0)
        grid[0, 0] = 1
        tree = ranked_search.Treap(*np.nonzero(grid), grid[grid > 0], n_terms, n_docs)
        query = np.unique(pick.integers(0, n_terms, 5))
        sums = grid[query].sum(axis=0)
        least = max(1, np.sort(sums)[::-1][: min(10, n_docs)][-1])
        columns, scores = tree.best(query, 10, 1)
        assert sorted(columns) == np.flatnonzero(sums >= least).tolist()
        assert (scores == sums[columns]).all()
