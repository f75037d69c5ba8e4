"""Removal of repeated passages against comparing every window."""

import hashlib
import random
import re

from hushwire.llm import repeats


def brute_force(docs, size):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    earliest = {}
    for i, found in split:
        for k in range(len(found) - size + 1):
            key = tuple(found[k : k + size])
            earliest[key] = min(earliest.get(key, i), i)
    for i, found in split:
        gone = set()
        for k in range(len(found) - size + 1):
            if earliest[tuple(found[k : k + size])] < i:
                gone.update(range(k, k + size))
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        yield i, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def test_equals_brute_force(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT_SHARE", 200)
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "\xa0x", "The"]
    passages = [pick.choices(vocabulary, k=n) for n in (49, 50, 51, 60, 120, 300)]
    texts = [None, "", "short", "w " * 400, "w " * 60, "a b " * 90]
    for n in range(400):
        found = pick.choices(vocabulary, k=pick.randint(0, 60))
        for passage in pick.choices(passages, k=pick.randint(0, 2)):
            found += passage[: pick.choice([len(passage), 55])] + pick.choices(vocabulary, k=pick.randint(0, 9))
        texts.append(pick.choice([" ", "\n\t", "\x0b"]).join(found))
    ids = list(range(5, 5 + len(texts)))
    pick.shuffle(ids)
    docs = list(zip(ids, texts))
    got = sorted(tuple(r) for r in repeats.removal_digests(make_docs(docs)).collect())
    assert got == sorted(brute_force(docs, 50))


def test_repeated_and_missing_ids(make_docs):
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_docs([(4, text), (4, "x " + text), (None, text), (9, text)])
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeats.removal_digests(docs).collect())
    assert got == [(0, 60, 0), (4, 60, 0), (4, 61, 0), (9, 60, 60)]
    assert repeats.removal_digests(make_docs([])).count() == 0
