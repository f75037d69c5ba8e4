"""Masking semantics: word boundaries, case folding, order and mask length."""

import pytest
from pyspark.sql import functions as F

import brute
from hushwire.operators import masking
from hushwire.operators.masking import build_dictionary, censor, mask_with, shadowed_words, snapshot_intervals

CASES = [
    ([], "spam", "spam"),
    (["spam"], "Spam SPAM spam", "**** **** ****"),
    (["spam"], "spammer antispam spam_x spam1", "spammer antispam spam_x spam1"),
    (["spam"], "spam, spam-x (spam)", "****, ****-x (****)"),
    (["spam"], "éspam spamé spam", "éspam spamé ****"),
    (["спам"], "спам СПАМ Спам спамер", "**** СПАМ Спам спамер"),
    (["café"], "café CAFÉ CAFé", "**** CAFÉ ****"),
    (["a.b"], "a.b axb", "*** axb"),
    (["c++"], "c++ c++x", "c++ ***x"),
    (["bad", "bad word"], "bad word", "*** word"),
    (["bad word", "word"], "bad word", "********"),
    (["a b", "b c"], "a b c", "*** c"),
    (["a\\eb"], "x a\\Eb y", "x **** y"),
    (["a😀b"], "a😀b", "****"),
    (["\\q"], "x \\Q y", "x \\Q y"),
    (["#x"], "#x a#x", "#x a**"),
    (["", " ", "\t"], "a b", "a b"),
    (["x*"], "ab", "ab"),
    (["b", "~*~"], "x~b~y", "x***y"),
    (["+-"], "a+-b a+--b", "a**b a+--b"),
]


def _censor(spark, words, texts):
    msgs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq bigint, text string")
    active = spark.createDataFrame([(w,) for w in words], "word string")
    return {r["seq"]: r["text"] for r in censor(msgs, active).collect()}


@pytest.mark.parametrize("words,text,expected", CASES)
def test_fixture_cases(spark, words, text, expected):
    assert _censor(spark, words, [text])[0] == expected
    assert brute.mask(text, words)[0] == expected


def test_star_words_see_earlier_masks(spark):
    # 'b' masks first (byte order), then 'a*' can match the partly masked text.
    text = "ab a*"
    expected, _ = brute.mask(text, ["a*", "b"])
    assert _censor(spark, ["a*", "b"], [text])[0] == expected


def test_words_that_changed_text_are_listed(spark):
    msgs = spark.createDataFrame([(1, "bad word here"), (2, "nothing")], "seq bigint, text string")
    active = spark.createDataFrame([("bad",), ("bad word",), ("here",)], "word string")
    d = build_dictionary(snapshot_intervals(active), None)
    got = {r["seq"]: (r["masked"], r["words"]) for r in mask_with(msgs, d, out="masked", words_out="words").collect()}
    assert got == {1: ("*** word ****", ["bad", "here"]), 2: ("nothing", [])}


def test_shadowed_words(spark):
    words = spark.createDataFrame([("bad",), ("bad word",), ("word",), ("abad",), ("c++",), ("c++x",)], "word string")
    got = {(r["earlier"], r["later"]) for r in shadowed_words(words).collect()}
    expected = set()
    ws = sorted(["bad", "bad word", "word", "abad", "c++", "c++x"], key=brute.utf8_key)
    for i, e in enumerate(ws):
        for later in ws[i + 1:]:
            if brute.mask_step(later, e) != later:
                expected.add((e, later))
    assert got == expected
    assert ("bad", "bad word") in got


def test_random_texts_match_model(spark):
    import random

    rng = random.Random(5)
    alphabet = ["spam", "Spam", "SPAM", "é", "_", " ", ",", "x", "++", "c", "bad", "word", "😀", "-", "a.b", "1"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    words = ["spam", "c++", "bad", "bad word", "a.b", "x", "é", "😀"]
    got = _censor(spark, words, texts)
    for i, t in enumerate(texts):
        assert got[i] == brute.mask(t, words)[0], t


def test_symbol_words_need_word_neighbours(spark):
    msgs = spark.createDataFrame([(1, "x 😀😀 y")], "seq bigint, text string")
    active = spark.createDataFrame([("😀😀",)], "word string")
    out = censor(msgs, active).select(F.col("text")).first()[0]
    # A boundary needs a word character on one side; emoji are not word
    # characters, so the word cannot match between spaces.
    assert out == "x 😀😀 y"


def test_filters_on_masking_results_do_not_repeat_the_fold(spark):
    import contextlib
    import io

    from conftest import records
    from hushwire.plans.moderation import moderation_verdicts
    from hushwire.plans.reports import banned_word_hits
    from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES

    # Invented rows; only the plan shape matters here.
    dumps = {
        MESSAGES: records(spark, [(3, "b", "m|a|b|spam eggs")]),
        BLOCKED_USERS: records(spark, [(1, "b", "b|c|BLOCK")]),
        BANNED_WORDS: records(spark, [(2, "s", "spam|ADD"), (2, "e", "eggs|ADD")]),
    }
    hits = banned_word_hits(moderation_verdicts(dumps, words_out="words"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        hits.explain("formatted")
    plan = buf.getvalue()
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert conditions and not any("regexp_replace" in c for c in conditions)
    assert sorted(tuple(r) for r in hits.collect()) == [("eggs", 1), ("spam", 1)]


def test_words_that_come_and_go_often(spark, monkeypatch):
    monkeypatch.setattr(masking, "LIST_PERIODS", 20)
    # Invented events: 'on' flips at every odd position, 'off' is banned once.
    events = [("on", s, s % 4 == 1) for s in range(1, 400, 2)] + [("off", 100, True), ("off", 200, False), ("x", 0, True)]
    events = spark.createDataFrame(events, "word string, seq bigint, active boolean")
    texts = spark.createDataFrame([(s, "on off x") for s in range(0, 500, 3)], "seq bigint, text string")
    got = {r.seq: r.text for r in masking.censor_asof(texts, events, (0, 499)).collect()}
    on = lambda s: "**" if 0 < s < 400 and (s - 1) // 2 % 2 == 0 else "on"
    assert got == {s: f"{on(s)} {'***' if 100 <= s < 200 else 'off'} *" for s in range(0, 500, 3)}
    d = masking.build_dictionary(masking.asof_intervals(events), (0, 499))
    assert d.buckets.count > 1
    assert d.table.groupBy("_run", "_part").count().where("count > 1").isEmpty()


def test_patterns_try_the_word_before_its_surroundings(spark):
    words = spark.createDataFrame([("spam",), ("c++",), ("\\E",)], "word string")
    patterns = words.select("word", masking.word_pattern("word").alias("p")).collect()
    assert all(r.p.startswith("(?i)\\Q" + r.word[0]) for r in patterns)


def test_period_lists_stay_short(spark):
    # One word that came and went 2,000 times.
    periods = spark.range(2000).selectExpr("'spam' word", "id * 10 lo", "id * 10 + 5 hi")
    lists = masking.build_dictionary(periods, (0, 20_000)).table.selectExpr("max(size(periods)) n").first()
    assert lists.n <= 2 * masking.LIST_PERIODS <= 1000


def test_long_texts_are_masked_in_pieces(spark, monkeypatch):
    import random

    monkeypatch.setattr(masking, "PIECE", 5)
    monkeypatch.setattr(masking, "LONG_TEXT", 10)
    rng = random.Random(7)
    # Made-up words and texts, cut so often that most words meet a cut.
    alphabet = ["spam", "SPAM", "é", " ", " ", ", ", "x", "++", "c", "bad ", "bad word", "😀", "-", "a.b", "1", "\n"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    words = ["spam", "c++", "bad", "bad ", "bad word", "word x", ", x", "a.b", "x", "é", "x😀"]
    msgs = spark.createDataFrame(list(enumerate(texts)), "seq bigint, text string")
    for listed in (words, [*words, "b*", "*"]):
        d = build_dictionary(snapshot_intervals(spark.createDataFrame([(w,) for w in listed], "word string")), None)
        got = {r.seq: (r.out, r.words) for r in mask_with(msgs, d, out="out", words_out="words").collect()}
        plain = {r.seq: r.text for r in mask_with(msgs, d).collect()}
        for i, t in enumerate(texts):
            assert got[i] == tuple(brute.mask(t, listed)), t
            assert plain[i] == got[i][0], t


def test_words_of_long_texts_take_no_pass_over_the_whole_text(spark):
    text = "one two three four, " * 500
    row = spark.createDataFrame([(text,)], "text string")
    mixed = F.array().cast("array<struct<folded:string>>")
    pieces = row.select(masking._pieces(F.col("text"), mixed)).first()[0]
    assert "".join(pieces) == text
    assert max(map(len, pieces)) < 2 * masking.PIECE


def test_single_spaces_are_not_looked_up(spark):
    texts = spark.createDataFrame([(1, "Ab c  d! É ")], "seq bigint, text string")
    assert texts.select(masking.runs_of("text")).first()[0][:-1] == ["ab", "c", "  ", "d", "! ", "É", " "]
