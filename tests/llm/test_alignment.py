"""Token alignment against comparing all token spans in plain Python."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hushwire.llm import token_alignment
from hushwire.llm.bpe import byte_alphabet
from tokenizers import Tokenizer

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]


@pytest.fixture(scope="module")
def models():
    a, b = (open(os.path.join(os.environ["TOKENIZER_DIR"], f), "rb").read() for f in FILES)
    return a.decode(), b


def spans(tokens):
    """(id, start, end) of tokens given as (id, bytes)."""
    at = 0
    for i, t in tokens:
        yield i, at, at + len(t)
        at += len(t)


def groups(text, a, b):
    """Groups of both tokenizers' ids, or none if the bytes differ."""
    if not text:
        return []
    as_byte = {c: i for i, c in enumerate(byte_alphabet())}
    coded = a.encode(" " + text, add_special_tokens=False)
    a_tokens = [(i, bytes(as_byte[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)]
    b_piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    b_tokens = [(i, b_piece(i)) for i in b.encode(text)]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a_tokens, b_tokens)):
        return []
    sides = [list(spans(side)) for side in (a_tokens, b_tokens)]
    cuts = sorted(set.intersection(*({end for _, _, end in side} for side in sides)))
    return [tuple([i for i, start, end in side if lo <= start and end <= hi] for side in sides) for lo, hi in zip([0, *cuts], cuts)]


def expected(texts, a, b):
    found = [groups(t, a, b) for _, t in texts]
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in found]
    held = Counter(pair for pairs in links for pair in set(pairs))
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    for (i, _), g, pairs in zip(texts, found, links):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in g)
        yield (
            i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(pairs),
            sum(held[p] == top[p[0]] for p in pairs), sum(held[p] for p in pairs),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        )


def test_alignment_equals_brute_force(make_docs, models, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 300)
    a, b = Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    pick = random.Random(8)
    parts = ["the", " house", " of", "Überraschung ", "\n", "  ", "   \n ", "\t", "don't", " 12345", "ééé", "…", "\U0001F600", " <s>",
             "<|endoftext|>", "漢字", "\xa0", " спам", "\x1c ", " \x85", "==", "http://x.y/z?q=1 ", "ing", " Supercalifragilistic"]
    texts = [(i, "".join(pick.choices(parts, k=pick.choice([1, 2, 8, 60])))) for i in range(300)]
    texts += [(400, None), (401, ""), (402, " "), (403, "a▁b c"), (404, "\x00"), (405, "ｆull width"), (None, "no id"), (3, "again"), (3, "again")]
    texts += [(406, "ab" * 20_000), (407, "x" * 9_999), (408, " " * 5000), (409, "é漢" * 3000)]
    docs = make_docs(texts).withColumnRenamed("extra", "row")
    got = token_alignment.alignment_digests(docs, *models).collect()
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got) == order(expected(texts, a, b))
    assert token_alignment.alignment_digests(docs.limit(0), *models).count() == 0


def test_galloping_finds_every_common_end():
    pick = np.random.default_rng(3)
    for small, large in ((0, 0), (0, 5), (1, 1), (7, 100_000), (3000, 3000), (400, 60_000)):
        a, b = (np.unique(pick.integers(0, 100_000, n)) for n in (small, large))
        for x, y in ((a, b), (b, a)):
            at_x, at_y = token_alignment.common_ends(x, y)
            assert x[at_x].tolist() == y[at_y].tolist() == sorted(set(x) & set(y))


def test_links_of_large_groups_are_counted(models):
    a, b = np.arange(200) % 7, np.arange(300) % 5
    found = list(token_alignment._links(a, b, np.array([150, 50]), np.array([297, 3])))
    counted = Counter()
    for group, x, y, n in found:
        for key, times in zip(zip(group.tolist(), x.tolist(), y.tolist()), n.tolist()):
            counted[key] += times
    sides = [(a[:150], b[:297]), (a[150:], b[297:])]
    assert counted == Counter((g, x, y) for g, (xs, ys) in enumerate(sides) for x in xs.tolist() for y in ys.tolist())
