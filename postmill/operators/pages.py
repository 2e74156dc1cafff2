"""Raw search responses: unwrap record arrays, rebuild runs, overlap rules.

A response body is JSON ``{"data": [record, ...]}``. Pages of one extraction
run overlap, because each request restarts one second before the last time
seen; failed requests have empty or HTML bodies, and some bodies are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmill.functions.ids import base36_to_long
from postmill.session import materialize

# Numbers are read as DOUBLE, since some captures write whole numbers as 5.0.
RECORD_DDL = (
    "id STRING, created_utc DOUBLE, author STRING, title STRING, body STRING, "
    "num_comments DOUBLE, total_awards_received DOUBLE"
)
BODY_DDL = "ARRAY<STRUCT<data: ARRAY<STRING>>>"
STRICT = {"allowSingleQuotes": "false"}


def whole(number: str) -> Column:
    """A field of a record as a whole number; null for a fraction."""
    value = F.col(f"r.{number}")
    return F.when(value == F.floor(value), value.cast("long"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``records`` (the body's data array, null when unusable) and
    ``usable``: status 200 and a body that is exactly one JSON object with a
    data array. The body is parsed as the only element of an array, so cut
    bodies, trailing text and concatenated objects all fail to parse."""
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), BODY_DDL, STRICT)
    with_parsed = pages.withColumn("_w", wrapped)
    data = F.try_element_at(F.col("_w"), F.lit(1))["data"]
    usable = (F.col("status") == 200) & (F.size("_w") == 1) & data.isNotNull()
    return with_parsed.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "records", F.when(F.col("usable"), F.transform(data, lambda element: F.from_json(element, RECORD_DDL, STRICT)))
    ).drop("_w")


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per record of a usable page: page_id, run_id, subreddit, mode,
    window bounds, page, pos (1-based), the record's fields and ``text`` (title
    in submission mode, body in comment mode). Accepts raw or parsed pages."""
    parsed = (pages if "records" in pages.columns else parse_pages(pages)).filter("usable")
    rows = parsed.select(
        "page_id", "run_id", "subreddit", "mode", "after_utc", "before_utc", "page",
        F.posexplode("records").alias("_pos", "r"),
    )
    return rows.select(
        "page_id", "run_id", "subreddit", "mode", "after_utc", "before_utc", "page",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("r.id").alias("id"),
        whole("created_utc").alias("created_utc"),
        F.col("r.author").alias("author"),
        F.when(F.col("mode") == "submission", F.col("r.title")).otherwise(F.col("r.body")).alias("text"),
        F.when(F.col("mode") == "submission", whole("num_comments")).alias("num_comments"),
        whole("total_awards_received").alias("total_awards_received"),
    ).withColumn("id_num", base36_to_long("id"))


def skipped_pages(pages: DataFrame) -> DataFrame:
    """Pages skipped as failed or broken, with the reason. Accepts raw or parsed pages."""
    parsed = (pages if "usable" in pages.columns else parse_pages(pages)).filter(~F.col("usable"))
    reason = F.when(F.col("status") != 200, F.lit("failed")).otherwise(F.lit("broken"))
    return parsed.select("page_id", "run_id", "page", "status", reason.alias("reason"))


def extract_runs(records: DataFrame) -> DataFrame:
    """Each run's records once per id, from the lowest page then earliest
    position, kept only when after_utc <= created_utc < before_utc.

    The pick is a combinable min over (page, pos), so a run holding a third of
    all records still merges map-side before the shuffle.
    """
    carry = ["subreddit", "mode", "after_utc", "before_utc", "id_num", "created_utc", "author", "text",
             "num_comments", "total_awards_received"]
    first = records.groupBy("run_id", "id").agg(F.min(F.struct("page", "pos", *carry)).alias("f"))
    out = first.select("run_id", "id", *[F.col(f"f.{c}").alias(c) for c in ["page", "pos", *carry]])
    inside = (F.col("created_utc") >= F.col("after_utc")) & (F.col("created_utc") < F.col("before_utc"))
    return out.filter(inside).select(
        "run_id", "subreddit", "mode", "page", "pos", "id", "id_num", "created_utc", "author", "text",
        "num_comments", "total_awards_received", "after_utc",
    )


def high_water_filter(records: DataFrame) -> DataFrame:
    """The extractor's overlap rule: visiting pages in order and records by
    id_num within a page, keep a record whose id_num is above 0 and above
    every id_num visited before it in the run.

    Computed as: the running maximum of earlier pages' maxima (one row per
    page, small), joined back to the records, plus the first visit of each
    id_num within its page. No task ever sorts a whole run.
    """
    records = materialize(records.select("run_id", "page", "pos", "id", "id_num", "created_utc"))
    page_max = records.groupBy("run_id", "page").agg(F.max("id_num").alias("_page_max"))
    earlier = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    prior = page_max.withColumn("_prior", F.max("_page_max").over(earlier)).select("run_id", "page", "_prior")
    firsts = records.filter(F.col("id_num").isNotNull()).groupBy("run_id", "page", "id_num").agg(
        F.min(F.struct("pos", "id", "created_utc")).alias("f")
    )
    joined = firsts.join(prior, ["run_id", "page"])
    kept = joined.filter((F.col("id_num") > 0) & (F.col("_prior").isNull() | (F.col("id_num") > F.col("_prior"))))
    return kept.select("run_id", "page", F.col("f.id").alias("id"), "id_num", F.col("f.created_utc").alias("created_utc"))


def run_report(pages: DataFrame) -> DataFrame:
    """Per run: requests, failed, broken, records, distinct_ids, repeated,
    kept_high_water, lost_high_water and outside_window."""
    parsed = materialize(parse_pages(pages))
    req = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("status") != 200, 1).otherwise(0)).alias("failed"),
        F.sum(F.when((F.col("status") == 200) & ~F.col("usable"), 1).otherwise(0)).alias("broken"),
        F.sum(F.when(F.col("usable"), F.size("records")).otherwise(0)).alias("records"),
    )
    recs = unwrap_pages(parsed)
    per_id = recs.filter("id is not null").groupBy("run_id", "id").agg(
        F.max(
            F.when(
                (F.col("created_utc") < F.col("after_utc")) | (F.col("created_utc") >= F.col("before_utc")) | F.col("created_utc").isNull(),
                1,
            ).otherwise(0)
        ).alias("_out")
    )
    ids = per_id.groupBy("run_id").agg(
        F.count("id").alias("distinct_ids"), F.sum("_out").alias("outside_window")
    )
    kept = high_water_filter(recs).groupBy("run_id").agg(F.count(F.lit(1)).alias("kept_high_water"))
    out = req.join(ids, "run_id", "left").join(kept, "run_id", "left")
    z = F.lit(0).cast("long")
    out = out.select(
        "run_id",
        F.col("requests").cast("long").alias("requests"),
        F.col("failed").cast("long").alias("failed"),
        F.col("broken").cast("long").alias("broken"),
        F.coalesce(F.col("records").cast("long"), z).alias("records"),
        F.coalesce(F.col("distinct_ids").cast("long"), z).alias("distinct_ids"),
        F.coalesce(F.col("kept_high_water").cast("long"), z).alias("kept_high_water"),
        F.coalesce(F.col("outside_window").cast("long"), z).alias("outside_window"),
    )
    return out.select(
        "run_id", "requests", "failed", "broken", "records", "distinct_ids",
        (F.col("records") - F.col("distinct_ids")).alias("repeated"),
        "kept_high_water",
        (F.col("distinct_ids") - F.col("kept_high_water")).alias("lost_high_water"),
        "outside_window",
    )
