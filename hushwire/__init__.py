"""hushwire: chat moderation over tables and streams on Apache Spark.

Messages are delivered unless their receiver has blocked their sender, and
banned words in delivered text are masked.  Both rule lists change over
time and apply as of each message's position in the log.
"""

__version__ = "0.1.0"
