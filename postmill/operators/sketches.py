"""Frequent terms with bounded error, without shuffling the long tail.

Exact document frequencies of every (week, term) pair shuffle one row per
distinct pair and map task, and the bigram tail makes that close to the input
size. Here each partition first counts its own titles' terms exactly
(vectorized in pandas), per week, and keeps only terms found in more than
``eps`` times its titles; the largest count it drops is kept as the
partition's fill value. Summing over partitions, a term's estimate adds its
count where kept and the fill value where dropped, so

    f(w) <= estimate(w) <= f(w) + eps * N

for N titles of the week, and every term with f(w) > eps * N is kept by some
partition. Only the kept terms (at most the partition's term-title pairs
divided by eps * its titles) and one fill row per partition and week travel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmill.session import materialize

SUMMARY_SCHEMA = "window_start date, word string, doc_count long, fill long, titles long"


def _partition_summary(eps: float):
    def summarize(batches):
        titles, counts = [], []
        for pdf in batches:
            if pdf.empty:
                continue
            titles.append(pdf.groupby("window_start").size())
            words = pdf.explode("words").dropna(subset=["words"])
            counts.append(words.groupby(["window_start", "words"]).size())
        if not titles:
            return
        per_week = pd.concat(titles).groupby(level=0).sum()
        per_word = pd.concat(counts).groupby(level=[0, 1]).sum() if counts else pd.Series(dtype="int64")
        for week, n in per_week.items():
            threshold = eps * n
            week_counts = per_word.xs(week, level=0) if week in per_word.index.get_level_values(0) else pd.Series(dtype="int64")
            kept = week_counts[week_counts > threshold]
            dropped = week_counts[week_counts <= threshold]
            fill = int(dropped.max()) if len(dropped) else 0
            rows = pd.DataFrame(
                {
                    "window_start": [week] * (len(kept) + 1),
                    "word": list(kept.index) + [None],
                    "doc_count": list(kept.astype("int64")) + [0],
                    "fill": [fill] * (len(kept) + 1),
                    "titles": [int(n)] * (len(kept) + 1),
                }
            )
            yield rows

    return summarize


def frequent_terms(texts: DataFrame, eps: float = 0.001, min_doc_freq: int = 3) -> DataFrame:
    """(window_start, word, doc_freq_est) with f <= est <= f + eps * N, every
    term with f >= min_doc_freq + eps * N reported and no estimate below
    ``min_doc_freq``. ``texts`` holds window_start and terms, one row per title."""
    docs = texts.select("window_start", F.array_distinct("terms").alias("words"))
    summary = materialize(docs.mapInPandas(_partition_summary(eps), SUMMARY_SCHEMA))
    # One fill row per (partition, week): the total fill of a week is what a
    # term dropped everywhere would be credited with.
    fills = summary.filter(F.col("word").isNull()).groupBy("window_start").agg(F.sum("fill").alias("total_fill"))
    kept = summary.filter(F.col("word").isNotNull()).groupBy("window_start", "word").agg(
        F.sum(F.col("doc_count") - F.col("fill")).alias("excess")
    )
    est = kept.join(fills, "window_start").select(
        "window_start", "word", (F.col("total_fill") + F.col("excess")).cast("long").alias("doc_freq_est")
    )
    return est.filter(F.col("doc_freq_est") >= min_doc_freq)
