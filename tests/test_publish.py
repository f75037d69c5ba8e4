"""Publishing outbox rows: rejects and a decode round trip."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hushwire.operators.decode import decode_block_events, decode_messages, decode_word_events
from hushwire.operators.publish import (
    outbox_rejects,
    publish_block_events,
    publish_messages,
    publish_word_events,
)

# Field text without the separator, and text that may hold it (the last field).
inner = st.text(alphabet=st.characters(blacklist_characters="|", blacklist_categories=("Cs",)), max_size=8)
last = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


def test_rejects_and_reasons(spark):
    chat = spark.createDataFrame(
        [(1, "m", "a", "b", "t|x"), (2, "m|1", "a", "b", "t"), (3, None, "a", "b", "t"), (4, "", "", "", "")],
        "seq bigint, message_id string, sender string, receiver string, text string",
    )
    blocks = spark.createDataFrame([(5, "a", "b", None), (6, "a|", "b", True)],
                                   "seq bigint, user string, blocked_user string, blocked boolean")
    words = spark.createDataFrame([(7, "Sp|am", True), (8, "Spam", False)], "seq bigint, word string, active boolean")
    got = {(r["source"], r["seq"], r["reason"]) for r in outbox_rejects(
        {"chat_outbox": chat, "block_changes": blocks, "word_changes": words}).collect()}
    assert got == {("chat_outbox", 2, "separator"), ("chat_outbox", 3, "null_field"),
                   ("block_changes", 5, "null_field"), ("block_changes", 6, "separator"),
                   ("word_changes", 7, "separator")}
    assert {r["seq"] for r in publish_messages(chat).collect()} == {1, 4}
    assert [tuple(r) for r in publish_word_events(words).collect()] == [(8, "Spam", "Spam|REMOVE")]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(inner, inner, inner, last), min_size=1, max_size=6))
def test_messages_round_trip(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "seq bigint, message_id string, sender string, receiver string, text string")
    wire = publish_messages(df).selectExpr("seq", "cast(null as timestamp) as ts", "key", "value")
    back = {r["seq"]: (r["message_id"], r["sender"], r["receiver"], r["text"]) for r in decode_messages(wire).collect()}
    # A value with three separators is never blank, so every row comes back.
    assert back == {i: r for i, r in enumerate(rows)}


def test_block_and_word_round_trip(spark):
    blocks = spark.createDataFrame([(1, "Bob ", "ann", True), (2, "x", "", False)],
                                   "seq bigint, user string, blocked_user string, blocked boolean")
    wire = publish_block_events(blocks).selectExpr("seq", "cast(null as timestamp) as ts", "key", "value")
    back = {r["seq"]: (r["user"], r["blocked_user"], r["blocked"]) for r in decode_block_events(wire).collect()}
    assert back == {1: ("Bob ", "ann", True), 2: ("x", "", False)}
    words = spark.createDataFrame([(3, "SpAm", True), (4, "x y", False)], "seq bigint, word string, active boolean")
    wire = publish_word_events(words).selectExpr("seq", "cast(null as timestamp) as ts", "key", "value")
    back = {r["seq"]: (r["word"], r["active"], r["key"]) for r in decode_word_events(wire).collect()}
    assert back == {3: ("spam", True, "SpAm"), 4: ("x y", False, "x y")}
