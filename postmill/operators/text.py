"""The text stages as a DataFrame operator, with the dictionaries they use.

Dictionaries are inlined into the plan as literals, which travel with every
task: up to ``INLINE_LEMMAS`` lemmas and ``INLINE_STOPWORDS`` stop words. For
larger ones the caller chooses ``Lexicon(..., inline=False)``; they are then
joined to the exploded tokens, which are regrouped by row key. Both ways give
the same result; a form listed twice has its first lemma in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmill.config import NGRAM_DELIMITER, NGRAM_N
from postmill.functions import text as tx

INLINE_LEMMAS = 1_000
INLINE_STOPWORDS = 10_000


@dataclass(frozen=True)
class Lexicon:
    """Lemma dictionary (form, lemma) and stop word list (word).

    ``resolve()`` collects dictionaries small enough to inline once, so a job
    that builds many plans (a stream's micro-batches) does not collect them
    again each time.
    """

    lemmas: DataFrame | None = None
    stopwords: DataFrame | None = None
    inline: bool = True
    inline_lemmas: dict | None = None
    inline_stopwords: list | None = None

    def resolve(self) -> "Lexicon":
        return self if not self.inline else replace(self, inline_lemmas=_inline_lemmas(self), inline_stopwords=_inline_stopwords(self))


def _unique_lemmas(lexicon: Lexicon) -> DataFrame:
    return lexicon.lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))


def _bounded_rows(df: DataFrame, limit: int) -> list:
    """The rows of ``df``, which must be ``limit`` at most."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"a dictionary of more than {limit} rows can't be inlined; use Lexicon(..., inline=False)")
    return rows


def _inline_lemmas(lexicon: Lexicon):
    if lexicon.inline_lemmas is not None:
        return lexicon.inline_lemmas
    if lexicon.lemmas is None:
        return {}
    return {r.form: r.lemma for r in _bounded_rows(_unique_lemmas(lexicon), INLINE_LEMMAS)} if lexicon.inline else None


def _inline_stopwords(lexicon: Lexicon):
    if lexicon.inline_stopwords is not None:
        return lexicon.inline_stopwords
    if lexicon.stopwords is None:
        return []
    if not lexicon.inline:
        return None
    return [r.word for r in _bounded_rows(lexicon.stopwords.select("word"), INLINE_STOPWORDS) if r.word is not None]


def text_terms(
    df: DataFrame,
    text_col: str,
    lexicon: Lexicon,
    key_cols: Sequence[str] | None = None,
    n: int = NGRAM_N,
    delimiter: str = NGRAM_DELIMITER,
    out: str = "terms",
    keep_stages: bool = False,
) -> DataFrame:
    """Add ``out``: the text's tokens, normalized, lemmatized and without stop
    words, followed by their adjacent n-grams.

    ``key_cols`` must identify rows uniquely; it is needed only when a
    dictionary is too large to inline. ``keep_stages`` keeps the token array of
    each stage as its own column.
    """
    pieces = tx.whitespace_pieces(F.col(text_col))
    lemmas = _inline_lemmas(lexicon)
    stops = _inline_stopwords(lexicon)
    if lemmas is not None and stops is not None:
        staged = df.withColumn("text_normalized", tx.normalize(pieces))
        staged = staged.withColumn("text_lemmas", tx.lemmatize("text_normalized", tx.lemma_map(lemmas)))
        staged = staged.withColumn("text_cleaned", tx.remove_stopwords("text_lemmas", stops))
    else:
        if not key_cols:
            raise ValueError("a large dictionary needs key_cols to regroup tokens")
        staged = _joined_stages(df, text_col, lexicon, list(key_cols), lemmas, stops)
    staged = staged.withColumn(out, tx.ngrams("text_cleaned", n, delimiter))
    if keep_stages:
        return staged.withColumn("text_tokens", tx.tokenize(F.col(text_col))).select(
            *df.columns, "text_tokens", "text_normalized", "text_lemmas", "text_cleaned", out
        )
    return staged.drop("text_normalized", "text_lemmas", "text_cleaned")


def _joined_stages(df, text_col, lexicon, key_cols, lemmas, stops) -> DataFrame:
    """Lemmas and stop words by join over exploded tokens, for large dictionaries."""
    toks = df.select(
        *key_cols, F.posexplode(tx.normalize(tx.whitespace_pieces(F.col(text_col)))).alias("pos", "norm")
    )
    if lemmas is not None:
        toks = toks.withColumn("lemma", F.coalesce(F.try_element_at(tx.lemma_map(lemmas), F.col("norm")), "norm"))
    else:
        dictionary = _unique_lemmas(lexicon).select(F.col("form").alias("norm"), F.col("lemma").alias("_lemma"))
        toks = toks.join(dictionary, "norm", "left").withColumn("lemma", F.coalesce("_lemma", "norm"))
    toks = toks.withColumn("_kept", F.lit(True))
    if stops is not None:
        toks = toks.withColumn("_kept", ~F.lower("lemma").isin(sorted({s.lower() for s in stops})) if stops else F.lit(True))
    else:
        stop_set = lexicon.stopwords.select(F.lower("word").alias("_stop")).distinct()
        toks = toks.join(stop_set, F.lower(toks["lemma"]) == stop_set["_stop"], "left").withColumn(
            "_kept", F.col("_stop").isNull()
        )

    def ordered(col, cond=None):
        entries = F.struct("pos", F.col(col).alias("v"))
        if cond is not None:
            entries = F.when(cond, entries)
        return F.transform(F.array_sort(F.collect_list(entries)), lambda e: e["v"])

    stages = toks.groupBy(*key_cols).agg(
        ordered("norm").alias("text_normalized"),
        ordered("lemma").alias("text_lemmas"),
        ordered("lemma", F.col("_kept")).alias("text_cleaned"),
    )
    empty = F.array().cast("array<string>")
    joined = df.join(stages, key_cols, "left")
    for c in ("text_normalized", "text_lemmas", "text_cleaned"):
        joined = joined.withColumn(c, F.coalesce(c, empty))
    return joined
