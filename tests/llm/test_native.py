"""Fingerprints and mixing against plain Python versions."""

import hashlib
import random

import pytest
from hushwire.llm import fingerprints, mixing
from pyspark.sql import functions as F


def test_edited_texts_and_likeness(make_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    pick = random.Random(3)
    texts = [" ".join(f"é{pick.randrange(500)}" for _ in range(pick.choice([0, 1, 4, 12, 13, 200]))) for _ in range(60)]
    texts += [None, "", "same text " * 40, "same text " * 40, "\U0001F600" * 9]
    ids = pick.sample(range(10**6), len(texts) - 1) + [10**15]
    docs = sorted(zip(ids, texts))
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(make_docs(docs)).collect()}
    assert len(got) == len(docs)
    by_text = {}
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        text, after, r = text or "", after or "", got[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if len(text.split()) > 100 and text != after:
            assert r.near_edited > 0.15 > r.near_next


def test_picks_are_least_and_rightmost(spark):
    text = " ".join(random.Random(1).choices("abc", k=120))
    row = spark.createDataFrame([(text,)], "text string")
    words = text.split()
    grams = [words[i : i + 5] for i in range(116)]
    hashes = [r[0] for r in spark.createDataFrame([(g,) for g in grams], "g array<string>").select(F.xxhash64("g")).collect()]
    want = {min((hashes[i], -i) for i in range(s, s + 8)) for s in range(109)}
    got = fingerprints.with_fingerprint(row, "text", "picked").first().picked
    assert {(p.h, p.i + 1) for p in got} == want


def test_single_and_no_document(make_docs):
    assert fingerprints.compare_with_edits(make_docs(["one two"])).first().near_next == 1
    assert fingerprints.compare_with_edits(make_docs([])).count() == 0


def fill(budget, children):
    """Share a budget among (weight, supply) children, one shortage at a time."""
    given, left = {}, dict(children)
    while left:
        total = sum(w for w, _ in left.values())
        dry = {n for n, (w, s) in left.items() if s <= budget * w / total + 1e-9}
        if not dry:
            return given | {n: budget * w / total for n, (w, _) in left.items()}
        for n in dry:
            given[n] = left.pop(n)[1]
            budget -= given[n]
    return given


def test_shortages_go_to_siblings_first(spark):
    supply = {("a", "x", "1"): 10, ("a", "x", "2"): 100, ("a", "y", "3"): 30, ("b", "x", "4"): 500, ("b", "z", "5"): 5}
    weights = {("a",): 3, ("b",): 1, ("a", "x"): 2, ("a", "x", "1"): 5}
    weight = lambda *names: weights.get(names, 1)
    for budget in (20, 150, 400, 10**6):
        under = lambda *names: sum(v for k, v in supply.items() if k[: len(names)] == names)
        want = {}
        for a, x in fill(budget, {n: (weight(n), under(n)) for n in "ab"}).items():
            langs = {k[1] for k in supply if k[0] == a}
            for b, y in fill(x, {n: (weight(a, n), under(a, n)) for n in langs}).items():
                leaves = {k[2] for k in supply if k[:2] == (a, b)}
                for c, z in fill(y, {n: (weight(a, b, n), under(a, b, n)) for n in leaves}).items():
                    want[a, b, c] = z
        rows = spark.createDataFrame([(*k, v) for k, v in supply.items()], "domain string, lang string, source string, supply bigint")
        got = {(r.domain, r.lang, r.source): r.budget for r in mixing.leaf_budgets(rows, budget, weights).collect()}
        assert got == pytest.approx(want)


def test_mix_meets_budgets(spark):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randint(0, 9), pick.choice(["en", None]), pick.choice(["s0", "s0", "s1"]), i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, key bigint")
    tokens = {r[0]: len(r[1].split()) for r in rows}
    every = sum(tokens.values())
    weights = {("d", "en", "s1"): 9}
    taken = mixing.mix(docs, F.lit("d"), weights, 0.9, epochs=3).collect()
    used = sum(tokens[r.doc_id] for r in taken)
    assert 0.9 * every - 40 <= used <= 0.9 * every
    assert len({(r.doc_id, r.epoch) for r in taken}) == len(taken)
    copies = {s: sum(r.epoch > 1 for r in taken if (r.lang, r.source) == s) for s in (("en", "s1"), ("en", "s0"))}
    assert copies["en", "s1"] > 0 == copies["en", "s0"]
    kept = mixing.keep_mixed(docs, F.lit("d"), {}, 0.5)
    assert kept.columns == docs.columns
    assert 0.5 * every - 40 <= sum(tokens[r.doc_id] for r in kept.collect()) <= 0.5 * every
    assert mixing.keep_mixed(docs, F.lit("d"), {}, 1.0).count() == len(rows)
    assert mixing.mix(docs.limit(0), F.lit("d"), {}, 0.5).count() == 0
    repeated = mixing.keep_mixed(docs, F.lit("d"), weights, 0.9, epochs=3)
    assert repeated.columns == docs.columns
    assert sorted(r.doc_id for r in repeated.collect()) == sorted(r.doc_id for r in taken)


@pytest.mark.parametrize("excluded", [("a",), ("a", "x"), ("a", "x", "1")])
def test_excluded_nodes_take_no_budget(spark, excluded):
    supply = {("a", "x", "1"): 1000, ("a", "y", "2"): 10, ("b", "x", "3"): 1000}
    rows = spark.createDataFrame([(*k, v) for k, v in supply.items()], "domain string, lang string, source string, supply bigint")
    got = {(r.domain, r.lang, r.source): r.budget for r in mixing.leaf_budgets(rows, 200, {excluded: 0}).collect()}
    assert sum(got.values()) == pytest.approx(200)
    assert not any(k[: len(excluded)] == excluded for k in got)


def test_columns_of_any_name_are_kept(spark):
    rows = [(i, "one two three", "en", "s", i, str(i), -i, [i]) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key int, epochs string, cut int, domain array<int>")
    kept = mixing.keep_mixed(docs, F.lit("d"), {}, 0.5)
    assert kept.columns == docs.columns
    assert 20 <= kept.count() <= 25
    assert {tuple(map(str, r)) for r in kept.collect()} <= {tuple(map(str, r)) for r in rows}
