"""Term statistics: title dedup, vocabulary, daily counts, ranks and vectors.

Everything is keyed by a window (``window_start`` plus optional group columns
such as the community), so a backfill of many weeks is one job whose weeks
never influence each other.

The central step, :func:`term_stats`, makes a single shuffle on (window, word)
after a map-side combine: per term it sums occurrences, distinct-text hits and
one occurrence count per day of the window. Vocabulary, caps and daily rows
then follow without touching the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmill.config import MIN_DOC_FREQ, VOCAB_SIZE
from postmill.session import materialize


def dedup_texts(
    texts: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per group and exact text (nulls form one group): the earliest,
    by (created_utc, id_num). Needs columns id, id_num and created_utc."""
    pick = F.min(F.struct("created_utc", "id_num", "id", *carry)).alias("_first")
    kept = texts.groupBy(*group_cols, text_col).agg(pick)
    return kept.select(
        *group_cols,
        text_col,
        *[F.col(f"_first.{c}").alias(c) for c in ("id", "id_num", "created_utc", *carry)],
    )


def _occurrences(terms: DataFrame) -> DataFrame:
    """Explode each text's terms once as occurrences and once per distinct term."""
    occ = F.transform(
        "terms", lambda t: F.struct(t.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))
    )
    doc = F.transform(
        F.array_distinct("terms"),
        lambda t: F.struct(t.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("doc")),
    )
    return F.explode(F.concat(occ, doc)).alias("e")


def term_stats(terms: DataFrame, group_cols: Sequence[str], day_col: str, n_days: int, sign: str | None = None) -> DataFrame:
    """Per window group and word: doc_freq (texts containing it), term_freq
    (occurrences) and ``daily``, an array of ``n_days`` occurrence counts
    indexed by days since ``window_start``.

    ``terms`` holds ``group_cols`` (with ``window_start``), ``day_col`` and
    ``terms``. With ``sign``, a column of 1 for added and -1 for removed texts,
    the result is what these change; see :func:`merge_stats`.
    """
    group = list(group_cols)
    times = F.col(sign) if sign else F.lit(1)
    exploded = terms.select(
        *group, F.datediff(day_col, "window_start").alias("day_idx"), times.alias("_times"), _occurrences(terms)
    ).select(*group, "day_idx", "e.word", (F.col("e.occ") * F.col("_times")).alias("occ"), (F.col("e.doc") * F.col("_times")).alias("doc"))
    per_day = [
        F.coalesce(F.sum(F.when(F.col("day_idx") == i, F.col("occ"))), F.lit(0)).cast("long")
        for i in range(n_days)
    ]
    return exploded.groupBy(*group, "word").agg(
        F.sum("doc").cast("long").alias("doc_freq"),
        F.sum("occ").cast("long").alias("term_freq"),
        F.array(*per_day).alias("daily"),
    )


def merge_stats(stats: DataFrame, changes: DataFrame, group_cols: Sequence[str], n_days: int) -> DataFrame:
    """Statistics after ``changes``: sums per window and word, without words that no text has any more."""
    group = list(group_cols)
    daily = [F.sum(F.get("daily", F.lit(i))).alias(f"_{i}") for i in range(n_days)]
    both = stats.unionByName(changes).groupBy(*group, "word").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("term_freq").alias("term_freq"), *daily)
    return both.filter("doc_freq > 0").select(*group, "word", "doc_freq", "term_freq", F.array(*[f"_{i}" for i in range(n_days)]).alias("daily"))


def vocabulary(stats: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Terms found in at least ``min_doc_freq`` distinct kept texts of a window."""
    return stats.filter(F.col("doc_freq") >= min_doc_freq)


def _freq_histogram(vocab: DataFrame, group: list[str]) -> DataFrame:
    """Per window and term_freq: how many terms have it, and how many have more.

    The histogram has one row per distinct frequency, far fewer than terms, so
    ranking across a whole window never sorts all of its terms in one task.
    """
    hist = vocab.groupBy(*group, "term_freq").agg(F.count(F.lit(1)).alias("_n_tf"))
    higher = Window.partitionBy(*group).orderBy(F.desc("term_freq")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return hist.withColumn("_above", F.coalesce(F.sum("_n_tf").over(higher), F.lit(0)))


def _rank_in_class(rows: DataFrame, group: list[str]) -> DataFrame:
    """Add ``_r``, the place by word among the terms of equal frequency of a window.

    Most terms of a large vocabulary are equally rare. They are counted by their
    first two characters and put in order within these, so no task sorts them all.
    """
    within = [*group, "term_freq"]
    rows = rows.withColumn("_start", F.substring("word", 1, 2))
    before = Window.partitionBy(*within).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*within, "_start").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(*within, "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*within, "_start").orderBy("word"))
    return rows.join(starts, [*within, "_start"]).withColumn("_r", F.col("_before") + place).drop("_start", "_before")


def limit_vocabulary(vocab: DataFrame, group_cols: Sequence[str], k: int = VOCAB_SIZE) -> DataFrame:
    """Keep at most ``k`` terms per window: most occurrences first, ties by word.

    Only the frequency class straddling the cut is ranked by word; every other
    term is kept or dropped by its class alone. The vocabulary is read twice
    (histogram and rows), so it is materialized once first.
    """
    group = list(group_cols)
    vocab = materialize(vocab)
    ranked = vocab.join(_freq_histogram(vocab, group), [*group, "term_freq"])
    whole = ranked.filter(F.col("_above") + F.col("_n_tf") <= k)
    edge = ranked.filter((F.col("_above") < k) & (F.col("_above") + F.col("_n_tf") > k))
    edge = _rank_in_class(edge, group).filter(F.col("_above") + F.col("_r") <= k).select(*ranked.columns, "_r")
    return whole.unionByName(edge.drop("_r")).drop("_above", "_n_tf")


def rank_vocabulary(vocab: DataFrame, group_cols: Sequence[str], k: int = VOCAB_SIZE) -> DataFrame:
    """Add ``rank`` (1-based, by term_freq descending then word) and keep ranks <= k."""
    group = list(group_cols)
    vocab = materialize(vocab)
    ranked = vocab.join(_freq_histogram(vocab, group), [*group, "term_freq"])
    ranked = ranked.filter(F.col("_above") < k)
    ranked = _rank_in_class(ranked, group).withColumn("rank", (F.col("_above") + F.col("_r")).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(*vocab.columns, "rank")


def daily_rows(stats: DataFrame, group_cols: Sequence[str], day_out: str) -> DataFrame:
    """Unpivot per-day counts into (group, word, wordcount, day) rows, no zeros."""
    group = list(group_cols)
    rows = stats.select(*group, "word", F.posexplode("daily").alias("_i", "wordcount"))
    rows = rows.filter(F.col("wordcount") > 0)
    return rows.select(
        *group, "word", "wordcount", F.date_add("window_start", F.col("_i")).alias(day_out)
    )


def count_terms_by_day(
    terms: DataFrame,
    group_cols: Sequence[str],
    day_col: str,
    n_days: int,
    day_out: str,
    min_doc_freq: int = MIN_DOC_FREQ,
    vocab_size: int = VOCAB_SIZE,
) -> DataFrame:
    """Daily occurrence counts of each window's capped vocabulary terms."""
    stats = term_stats(terms, group_cols, day_col, n_days)
    vocab = limit_vocabulary(vocabulary(stats, min_doc_freq), group_cols, vocab_size)
    return daily_rows(vocab, group_cols, day_out)


def count_vectors(
    vocab_ranked: DataFrame,
    stats_days: DataFrame,
    days: DataFrame,
    group_cols: Sequence[str],
    day_col: str,
) -> DataFrame:
    """Sparse count vector per day: vocabulary size, ascending term indices
    (rank - 1) and their counts. ``days`` lists (group, day) holding texts, so
    days without vocabulary terms get empty arrays."""
    group = list(group_cols)
    sizes = vocab_ranked.groupBy(*group).agg(F.count(F.lit(1)).cast("int").alias("size"))
    cells = stats_days.join(vocab_ranked.select(*group, "word", "rank"), [*group, "word"])
    # Both sides hold at most the capped vocabulary per window, so the join is small.
    per_day = cells.groupBy(*group, day_col).agg(
        F.array_sort(F.collect_list(F.struct((F.col("rank") - 1).alias("i"), F.col("wordcount").alias("c")))).alias("_cells")
    )
    out = days.join(per_day, [*group, day_col], "left").join(sizes, group, "left")
    empty_cells = F.array().cast("array<struct<i:int,c:bigint>>")
    cells_col = F.coalesce("_cells", empty_cells)
    return out.select(
        *group,
        day_col,
        F.coalesce("size", F.lit(0)).alias("size"),
        F.transform(cells_col, lambda e: e["i"].cast("int")).alias("indices"),
        F.transform(cells_col, lambda e: e["c"].cast("double")).alias("counts"),
    )


def terms_by_day(terms: DataFrame, group_cols: Sequence[str], day_col: str) -> DataFrame:
    """Every term occurrence of a day's texts in one list, sorted by code point.

    Occurrences are first counted per (day, term), combinable map-side, so the
    per-day gather holds distinct terms with counts and expands them at the end.
    """
    group = list(group_cols)
    terms = materialize(terms.select(*group, day_col, "terms"))
    days = terms.select(*group, day_col).distinct()
    counts = terms.select(*group, day_col, F.explode("terms").alias("word")).groupBy(*group, day_col, "word").count()
    gathered = counts.groupBy(*group, day_col).agg(
        F.array_sort(F.collect_list(F.struct("word", "count"))).alias("_wc")
    )
    listed = F.flatten(F.transform("_wc", lambda e: F.array_repeat(e["word"], e["count"].cast("int"))))
    empty = F.array().cast("array<string>")
    return days.join(gathered, [*group, day_col], "left").select(
        *group, day_col, F.coalesce(listed, empty).alias("terms")
    )


def top_terms(rows: DataFrame, partition_cols: Sequence[str], k: int = 10) -> DataFrame:
    """Top ``k`` rows per partition by wordcount descending, then word; adds rank."""
    w = Window.partitionBy(*partition_cols).orderBy(F.desc("wordcount"), "word")
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def vector_rows(vectors: DataFrame, vocab_ranked: DataFrame, group_cols: Sequence[str], day_col: str) -> DataFrame:
    """Decode count vectors into (group, word, wordcount, day) rows: each index
    is joined to the term whose rank is index + 1. The vocabulary is at most
    the capped size per window, so it is a small side."""
    group = list(group_cols)
    cells = vectors.select(*group, day_col, F.explode(F.arrays_zip("indices", "counts")).alias("c"))
    cells = cells.select(*group, day_col, (F.col("c.indices") + 1).alias("rank"), F.col("c.counts").cast("long").alias("wordcount"))
    words = vocab_ranked.select(*group, F.col("rank").cast("long").alias("rank"), "word")
    return cells.join(words, [*group, "rank"]).select(*group, "word", "wordcount", day_col)


def union_daily_counts(per_day: dict, day_out: str) -> DataFrame | None:
    """Tag each day's (word, wordcount) frame with its date and union them,
    keeping duplicates. For counts produced day by day; counts computed over
    a whole window already carry their day."""
    out = None
    for day, frame in sorted(per_day.items()):
        tagged = frame.select("word", F.col("wordcount").cast("long").alias("wordcount"), F.lit(day).alias(day_out))
        out = tagged if out is None else out.unionByName(tagged)
    return out
