"""Decoding and validation of wire records."""

import pytest

from conftest import records
from hushwire.operators.decode import (
    MalformedRecordError,
    decode_block_events,
    decode_messages,
    decode_word_events,
    drop_blank_records,
    malformed_all,
    require_well_formed,
)
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES


def test_blank_values_are_skipped(spark):
    rows = [(1, "k", None), (2, "k", ""), (3, "k", "\t\n "), (4, "k", " "), (5, "k", " "),
            (6, "k", " "), (7, "k", "\u001f\u000b"), (8, "k", "x")]
    kept = {r["seq"] for r in drop_blank_records(records(spark, rows)).collect()}
    assert kept == {5, 6, 8}


def test_message_text_keeps_separators(spark):
    rows = [(1, "b", "m|a|b|x|y"), (2, "b", "m|a|b|"), (3, None, "|||"), (4, "b", "m|a|b"),
            (5, "b", "m|a|b| lead\nline\t")]
    got = {r["seq"]: (r["message_id"], r["sender"], r["receiver"], r["text"], r["key"])
           for r in decode_messages(records(spark, rows)).collect()}
    assert got == {
        1: ("m", "a", "b", "x|y", "b"),
        2: ("m", "a", "b", "", "b"),
        3: ("", "", "", "", None),
        5: ("m", "a", "b", " lead\nline\t", "b"),
    }


def test_block_actions(spark):
    rows = [(1, "u", "bob|alice|block"), (2, "u", "bob|alice|BLOCK "), (3, "u", "bob|alice|BLOCK|x"),
            (4, "u", "bob|alice|"), (5, "u", "bob|alice"), (6, "u", "Bob|alice|Block"), (7, "u", "bob|alice|BLOCKED")]
    got = {r["seq"]: (r["user"], r["blocked"]) for r in decode_block_events(records(spark, rows)).collect()}
    assert got == {1: ("bob", True), 2: ("bob", False), 3: ("bob", False), 4: ("bob", False),
                   6: ("Bob", True), 7: ("bob", False)}


def test_word_actions_and_lower_case(spark):
    rows = [(1, "SpAm", "SpAm|add"), (2, "spam", "spam|DELETE"), (3, "a", "a|b|ADD"), (4, None, "|ADD"),
            (5, "spam", "spam"), (6, "x", "СПАМ|ADD"), (7, "x", " Spam |ADD ")]
    got = {r["seq"]: (r["word"], r["active"], r["key"]) for r in decode_word_events(records(spark, rows)).collect()}
    assert got == {1: ("spam", True, "SpAm"), 2: ("spam", False, "spam"), 3: ("a", False, "a"),
                   4: ("", True, None), 6: ("спам", True, "x"), 7: (" spam ", False, "x")}


def test_malformed_reject_table(spark):
    dumps = {
        MESSAGES: records(spark, [(1, "b", "m|a|b"), (2, "b", " "), (3, "b", "m|a|b|t"), (4, "b", " ")]),
        BLOCKED_USERS: records(spark, [(5, "u", "bob|alice")]),
        BANNED_WORDS: records(spark, [(6, "w", "spam"), (7, "w", None)]),
    }
    got = {(r["topic"], r["seq"], r["fields"]) for r in malformed_all(dumps).collect()}
    assert got == {("messages", 1, 3), ("messages", 2, 1), ("blocked_users", 5, 2), ("banned_words", 6, 1)}
    with pytest.raises(MalformedRecordError, match="m\\|a\\|b"):
        require_well_formed(dumps)


def test_well_formed_input_passes_strict_check(spark):
    dumps = {
        MESSAGES: records(spark, [(1, "b", "m|a|b|t"), (2, "b", None), (3, "b", "  ")]),
        BLOCKED_USERS: records(spark, [(5, "u", "bob|alice|BLOCK")]),
        BANNED_WORDS: records(spark, [(6, "w", "spam|ADD")]),
    }
    require_well_formed(dumps)


def test_decoding_does_not_search_values_for_blanks(spark):
    # Made-up records: null, blank, too few fields, and separators in a text of several bytes a character.
    values = [None, "", " \t", "a|b|c", "m|a|b|é|😀"]
    df = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    messages = decode_messages(df)
    assert [(r.seq, r.text) for r in messages.collect()] == [(4, "é|😀")]
    assert "RLIKE" not in messages._jdf.queryExecution().optimizedPlan().toString()
