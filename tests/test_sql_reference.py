"""Jobs against the DuckDB reference SQL kept beside them."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from hushwire import jobs
from hushwire.operators import audit, blocking, decode, publish, rules
from hushwire.sources import records

TABLES = ["chat_records", "block_records", "word_records", "chat_outbox", "block_changes", "word_changes"]

CASES = {
    "read_records": (jobs.read_records_job, records.READ_RECORDS_SQL),
    "drop_blank_records": (jobs.drop_blank_records_job, decode.DROP_BLANK_RECORDS_SQL),
    "decode_messages": (jobs.decode_messages_job, decode.DECODED_MESSAGES_SQL),
    "decode_block_events": (jobs.decode_block_events_job, decode.DECODED_BLOCK_EVENTS_SQL),
    "decode_word_events": (jobs.decode_word_events_job, decode.DECODED_WORD_EVENTS_SQL),
    "malformed_records": (jobs.malformed_records_job, decode.MALFORMED_RECORDS_SQL),
    "misrouted_records": (jobs.misrouted_records_job, decode.MISROUTED_RECORDS_SQL),
    "late_arrivals": (jobs.late_arrivals_job, audit.LATE_ARRIVALS_SQL),
    "resent_records": (jobs.resent_records_job, audit.RESENT_RECORDS_SQL),
    "outbox_rejects": (jobs.outbox_rejects_job, publish.OUTBOX_REJECTS_SQL),
    "publish_messages": (jobs.publish_messages_job, publish.PUBLISH_MESSAGES_SQL),
    "publish_block_events": (jobs.publish_block_events_job, publish.PUBLISH_BLOCK_EVENTS_SQL),
    "publish_word_events": (jobs.publish_word_events_job, publish.PUBLISH_WORD_EVENTS_SQL),
    "active_blocks": (jobs.active_blocks_job, rules.ACTIVE_BLOCKS_SQL),
    "active_banned_words": (jobs.active_banned_words_job, rules.ACTIVE_BANNED_WORDS_SQL),
    "active_blocks_as_of": (jobs.active_blocks_as_of_job, rules.ACTIVE_BLOCKS_AS_OF_SQL),
    "active_banned_words_as_of": (jobs.active_banned_words_as_of_job, rules.ACTIVE_BANNED_WORDS_AS_OF_SQL),
    "compact_block_changelog": (jobs.compact_block_changelog_job, rules.COMPACT_BLOCK_CHANGELOG_SQL),
    "compact_word_changelog": (jobs.compact_word_changelog_job, rules.COMPACT_WORD_CHANGELOG_SQL),
    "merge_block_state": (jobs.merge_block_state_job, rules.ACTIVE_BLOCKS_SQL),
    "merge_word_state": (jobs.merge_word_state_job, rules.ACTIVE_BANNED_WORDS_SQL),
    "block_intervals": (jobs.block_intervals_job, rules.BLOCK_INTERVALS_SQL),
    "word_active_intervals": (jobs.word_active_intervals_job, rules.WORD_ACTIVE_INTERVALS_SQL),
    "rule_updates": (jobs.rule_updates_job, rules.RULE_UPDATES_SQL),
    "rule_churn": (jobs.rule_churn_job, rules.RULE_CHURN_SQL),
    "daily_rule_activity": (jobs.daily_rule_activity_job, rules.DAILY_RULE_ACTIVITY_SQL),
    "banned_word_dictionary": (jobs.banned_word_dictionary_job, rules.BANNED_WORD_DICTIONARY_SQL),
    "export_block_lists": (jobs.export_block_lists_job, rules.EXPORT_BLOCK_LISTS_SQL),
    "mutual_blocks": (jobs.mutual_blocks_job, rules.MUTUAL_BLOCKS_SQL),
    "top_blocked_senders": (jobs.top_blocked_senders_job, rules.TOP_BLOCKED_SENDERS_SQL),
    "filter_blocked": (jobs.filter_blocked_job, blocking.FILTER_BLOCKED_SQL),
    "filter_blocked_asof": (jobs.filter_blocked_asof_job, blocking.FILTER_BLOCKED_ASOF_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    got = collections.Counter(tuple(_norm(x) for x in r) for r in job(spark, path).collect())
    assert got == expected
