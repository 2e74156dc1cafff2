"""Landed JSON Lines: validate each line against its mode and type it.

A line's mode and window come from its file path,
``landing/<community>/<mode>/<yyyy-mm-dd>/<file>``. Each line is parsed once
into a VARIANT, whose value types tell a JSON string from a number, so the
checks run in the JVM without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmill.config import COMMENT_FIELDS, INTEGER_FIELDS, SUBMISSION_FIELDS
from postmill.functions.time import parse_day

_STRING_TYPES = ("STRING", "VOID")
_OUTPUT_FIELDS = ("id", "author", "created_utc", "title", "body", "num_comments", "total_awards_received")
_REQUIRED = {"submission": SUBMISSION_FIELDS, "comment": COMMENT_FIELDS}


_ALL_KEYS = tuple(dict.fromkeys([*SUBMISSION_FIELDS, *COMMENT_FIELDS, "subreddit"]))


def _val(key: str) -> str:
    return f"_val_{key}"


def _kind(key: str) -> str:
    return f"_kind_{key}"


def _type_ok(key: str) -> Column:
    """Present key's value has the right JSON type (missing keys pass here)."""
    kind = F.col(_kind(key))
    if key in INTEGER_FIELDS:
        digits = F.expr(f"try_variant_get({_val(key)}, '$', 'string')").rlike(r"^[0-9]+\z")
        number = F.expr(f"try_variant_get({_val(key)}, '$', 'double')")
        fits = F.expr(f"try_variant_get({_val(key)}, '$', 'bigint')").isNotNull()
        written = F.when(kind == "STRING", digits).otherwise(~kind.isin("BOOLEAN") & (number == F.floor(number)))
        ok = (kind == "VOID") | (written & fits)
    else:
        ok = kind.isin(*_STRING_TYPES)
    return F.col(_val(key)).isNull() | F.coalesce(ok, F.lit(False))


def _present(key: str) -> Column:
    return F.col(_val(key)).isNotNull()


def _mode_rule(mode: str, make) -> Column:
    cond = F.lit(True)
    for key in _REQUIRED[mode]:
        cond = cond & make(key)
    return cond


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per line: line_id, community, mode, window_start, status
    ('ok', 'malformed' or 'missing_key') and the typed fields of ok lines.

    malformed: not exactly one JSON object (empty and cut lines included), a
    required value of the wrong type, or an unknown mode. missing_key: a
    required key of the mode is absent. A number must be whole (5.0 is) and fit 64
    bits; a string of digits counts as one. Null values and extra keys are allowed.

    Each stage is its own projection, so every line is parsed once and each
    key looked up once (the optimizer keeps expensive expressions from being
    repeated when it merges projections).
    """
    parts = F.split("file", "/")
    parsed = lines.select(
        "line_id",
        F.try_element_at(parts, F.lit(2)).alias("community"),
        F.try_element_at(parts, F.lit(3)).alias("mode"),
        parse_day(F.try_element_at(parts, F.lit(4))).alias("window_start"),
        # Parsed as the only element of an array: trailing text or a second
        # object then makes the whole value invalid, so one parse decides.
        F.expr("try_parse_json(concat('[', line, ']'))").alias("_arr"),
    ).select("*", F.expr("variant_get(_arr, '$[0]')").alias("_v"), F.expr("variant_get(_arr, '$[1]')").alias("_second"))
    looked_up = parsed.select(
        "*",
        F.expr("schema_of_variant(_v)").alias("_top"),
        *[F.expr(f"variant_get(_v, '$.{k}')").alias(_val(k)) for k in _ALL_KEYS],
    )
    typed = looked_up.select(
        "*", *[F.expr(f"schema_of_variant({_val(k)})").alias(_kind(k)) for k in _ALL_KEYS if k != "subreddit"]
    )
    one_object = F.col("_v").isNotNull() & F.col("_second").isNull() & F.col("_top").startswith("OBJECT")
    mode = F.col("mode")
    types_ok = F.when(mode == "submission", _mode_rule("submission", _type_ok)).when(
        mode == "comment", _mode_rule("comment", _type_ok)
    )
    keys_ok = F.when(mode == "submission", _mode_rule("submission", _present)).when(
        mode == "comment", _mode_rule("comment", _present)
    )
    status = (
        F.when(~F.coalesce(one_object, F.lit(False)), "malformed")
        .when(~F.coalesce(types_ok, F.lit(False)), "malformed")
        .when(~keys_ok, "missing_key")
        .otherwise("ok")
    )
    staged = typed.withColumn("status", status)
    ok = F.col("status") == "ok"

    def field(key: str) -> Column:
        kind = "bigint" if key in INTEGER_FIELDS else "string"
        in_mode = F.lit(False)
        for m, keys in _REQUIRED.items():
            if key in keys:
                in_mode = in_mode | (mode == m)
        return F.when(ok & in_mode, F.expr(f"try_variant_get({_val(key)}, '$', '{kind}')")).alias(key)

    return staged.select(
        "line_id", "community", "mode", "window_start", "status",
        *[field(k) for k in _OUTPUT_FIELDS],
        F.when(ok, F.expr(f"try_variant_get({_val('subreddit')}, '$', 'string')")).alias("subreddit"),
    )


def first_valid_records(classified: DataFrame) -> DataFrame:
    """One row per (mode, id) among ok lines: the one with the smallest line_id.
    The pick is a combinable min, so repeated stretches merge map-side."""
    ok = classified.filter(F.col("status") == "ok")
    carry = ["window_start", "community", "subreddit", *[c for c in _OUTPUT_FIELDS if c != "id"]]
    first = ok.groupBy("mode", "id").agg(F.min(F.struct("line_id", *carry)).alias("f"))
    return first.select("mode", "id", *[F.col(f"f.{c}").alias(c) for c in ["line_id", *carry]])


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid lines with their reason."""
    return classified.filter(F.col("status") != "ok").select(
        "line_id", "community", "mode", "window_start", F.col("status").alias("reason")
    )
