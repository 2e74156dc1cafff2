"""postmill: Spark jobs over an archive of forum posts and comments.

It selects records by community and time window, lands them as typed Parquet,
loads day-partitioned tables idempotently, and counts title unigrams and
bigrams per day through tokenizing, normalizing, lemmatizing and stop-word
removal; for one window, a backfill of many weeks, or a stream of arriving
files.
"""

__version__ = "0.1.0"
