"""Lines repeated across documents, against a plain Python version."""

import hashlib
import random
from collections import defaultdict

from hushwire.llm import repeated_lines


def expected(texts):
    """(lines, dropped lines, rest) per document id, for ids that are not null."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    for i, text in texts:
        lines = (text or "").split("\n")
        gone = lambda line: i is not None and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != i
        kept = [line for line in lines if not gone(line)]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_digests_equal_brute_force(make_docs):
    pick = random.Random(1)
    common = ["All rights reserved by the people who wrote this", "é" * 40, "x" * 39, "Menu | Home | About | Contact | Imprint | Jobs", ""]
    spelled = [lambda s: s, str.upper, lambda s: f" \t{s}\x0b", lambda s: s + "\r", lambda s: "\xa0" + s]
    line = lambda: pick.choice(spelled)(pick.choice(common)) if pick.random() < 0.6 else f"only here {pick.random()} " * 3
    texts = [(i, "\n".join(line() for _ in range(pick.choice([0, 1, 3, 200])))) for i in range(60)]
    texts += [(70, None), (71, ""), (72, "\n"), (None, common[0]), (None, None), (5, common[0]), (5, common[0]), (-3, common[3])]
    docs = make_docs(texts).withColumnRenamed("extra", "keep")
    got = repeated_lines.removal_digests(docs).collect()
    want = [(i, n, gone, hashlib.sha256(rest.encode()).hexdigest()) for i, n, gone, rest in expected(texts)]
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got) == order(want)
    assert sum(r.n_dropped for r in got) > 500
    left = repeated_lines.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    rest = [(i, None if text is None else kept) for (i, text), (_, _, _, kept) in zip(texts, expected(texts))]
    assert order(left.select("doc_id", "text").collect()) == order(rest)


def test_lines_of_few_documents_stay(make_docs):
    text = "A line of more than forty characters, held four times"
    docs = make_docs([f"{text}\n{text}\n{text}"] * 4)
    assert {r.n_dropped for r in repeated_lines.removal_digests(docs).collect()} == {0}
    assert repeated_lines.removal_digests(docs.limit(0)).count() == 0
