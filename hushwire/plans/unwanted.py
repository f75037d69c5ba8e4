"""Finding unwanted messages: campaigns of one wording, and scores learnt from blocks."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushwire.functions.buckets import SeqBuckets
from hushwire.functions.text import WORD_CLASS
from hushwire.operators.blocking import MSG_KEY, flag_blocked_asof


def words_of(text: str) -> Column:
    """All words of a text, as written."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CLASS}+"), F.lit(0))


def spam_campaigns(messages: DataFrame, block_events: DataFrame, buckets: SeqBuckets) -> DataFrame:
    """Wordings that went to two or more receivers, blocked or not.

    Texts have one wording if their lower-cased words are equal in order.  They
    are counted by a SHA-256 hash of it, and only the first message of each
    campaign gives the wording itself.
    """
    worded = messages.select(*MSG_KEY, F.lower(F.array_join(words_of("text"), " ")).alias("wording"))
    worded = worded.where("wording != ''").withColumn("mark", F.sha2("wording", 256))
    judged = flag_blocked_asof(worded.select(*MSG_KEY, "mark").distinct(), block_events, buckets)
    campaigns = (
        judged.groupBy("mark")
        .agg(
            F.count_distinct("sender").alias("senders"),
            F.count_distinct("receiver").alias("receivers"),
            F.count("*").alias("messages"),
            F.count_if("blocked").alias("blocked_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where("receivers > 1")
    )
    first = worded.select(F.col("seq").alias("first_seq"), "mark", "wording")
    # Repeated rows of a first message would repeat its campaign.
    named = campaigns.join(first, ["first_seq", "mark"]).dropDuplicates(["mark"])
    return named.select(
        "wording", "senders", "receivers", "messages", "blocked_messages", "first_seq", "last_seq"
    )


def score_messages(decisions: DataFrame, features: int = 1 << 18) -> DataFrame:
    """Delivered messages with a ``score``: how likely each is unwanted.

    A naive Bayes model learns from blocked and delivered messages which words and
    senders are typical of blocked ones.  ``score`` is the logarithm of the
    odds: above 0, a message is more like the blocked ones.  It is null where
    nothing was ever blocked.  A word counts once per message, in lower case.
    Words share ``features`` hashed places, which bounds the model's size.

    ``decisions`` holds seq, message_id, sender, receiver, text and ``blocked``.
    It is read more than once, so it should be a stored table.
    """
    columns = ["seq", "message_id", "sender", "receiver", "text"]
    messages = decisions.select(*columns, F.col("blocked").cast("double").alias("label")).dropDuplicates(["seq"])
    # A space is in no word, so a sender is never taken for one.
    sender = F.array(F.concat(F.lit("from "), F.col("sender")))
    tokens = F.concat(sender, F.transform(words_of("text"), F.lower))
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="tokens", outputCol="features")
    counted = hashing.transform(messages.withColumn("tokens", tokens))
    delivered = counted.where("label = 0")
    if messages.where("label = 1").isEmpty() or delivered.isEmpty():
        return delivered.select(*columns, F.lit(None).cast("double").alias("score"))
    odds = vector_to_array("rawPrediction")
    scored = NaiveBayes().fit(counted).transform(delivered)
    return scored.select(*columns, (odds[1] - odds[0]).alias("score"))
