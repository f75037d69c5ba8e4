"""BPE coding and token counts against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from hushwire.llm import bpe, token_counts

SPECIAL = "<|endoftext|>"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: mixed scripts, runs, special strings, cut words."""
    pick = random.Random(5)
    letters = "abc the\n  '’éßñ<|>0123 \t日本한İΣσ\U0001F600՘" + SPECIAL
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(400)]
    return texts + [None, "", "a" * 30_000, " " * 999 + "x", f"x{SPECIAL} y{SPECIAL}", "İ Σας J̌"] * 2


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_equals_library(make_docs, odd_texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.round_trip_digests(make_docs(odd_texts), path).collect()}
    assert len(got) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == digest(",".join(map(str, ids)))
        assert got[i].decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_cut_characters_decode_as_the_library_does(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = library.encode("日本\U0001F600").ids
    lists = [ids[:k] for k in range(len(ids))] + [None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, ids array<int>")
    got = rows.select("i", bpe.decode_tokens(spark, rows.ids, path).alias("t")).collect()
    for r in got:
        want = lists[r.i]
        assert r.t == (None if want is None else library.decode(want, skip_special_tokens=False))


def test_counts_equal_library(make_docs, odd_texts):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = token_counts.token_counts(make_docs(odd_texts), path, limit=20).collect()
    assert len(got) == len(odd_texts)
    for r in got:
        text = odd_texts[r.doc_id] or ""
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), want, want > 20)


def test_texts_with_rare_characters_use_the_tables():
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    counter = token_counts.TokenCounter(library.to_str(), {})
    text = f"Ünheardofword 5 € \U0001F600\U0001F600 ราคา السعر İ Σας J̌ {SPECIAL} It's"
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert {"ünheardofword", "€", "'s"} <= counter.keys()


def test_settled_characters_split_as_the_library_splits():
    split = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).pre_tokenizer
    for code in range(0x110000):
        char = chr(code)
        if 0xD800 <= code < 0xE000 or bpe.UNSETTLED.search(char):
            continue
        for side in "a1!":
            text = side + char + side
            assert len(split.pre_tokenize_str(text)) == len(bpe.PRE_TOKEN.findall(text)), hex(code)


def test_empty_table(make_docs):
    assert bpe.round_trip_digests(make_docs([]), tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert token_counts.token_counts(make_docs([]), tokenizer_path("word_bpe_49k.json")).count() == 0
