"""Column expressions of the text stages: tokenize, normalize, lemmatize,
remove stop words and build n-grams.

Each stage maps an array of strings to an array of strings inside one row, so
the whole chain runs in the JVM next to the scan, with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates pieces: space, tab, line feed, carriage return,
# form feed and vertical tab (Java regex syntax).
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"
# Characters a normalized token keeps: Unicode letters and '+'.
NOT_TERM_CHAR = "[^\\p{L}+]"
# A piece split into leading punctuation, middle and trailing punctuation.
PIECE_PARTS = "(?s)^(\\p{P}*)(.*?)(\\p{P}*)\\z"
PUNCT_CHAR = "\\p{P}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document(text: Column | str) -> Column:
    """The text as one document; a null text is the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def whitespace_pieces(text: Column | str) -> Column:
    """Non-empty pieces of the text between runs of white space, in order."""
    return F.filter(F.split(document(text), WHITESPACE_RUN), lambda p: p != F.lit(""))


def _piece_tokens(piece: Column) -> Column:
    lead = F.regexp_extract(piece, PIECE_PARTS, 1)
    middle = F.regexp_extract(piece, PIECE_PARTS, 2)
    trail = F.regexp_extract(piece, PIECE_PARTS, 3)
    return F.concat(
        F.regexp_extract_all(lead, F.lit(PUNCT_CHAR), 0),
        F.filter(F.array(middle), lambda m: m != F.lit("")),
        F.regexp_extract_all(trail, F.lit(PUNCT_CHAR), 0),
    )


def tokenize(text: Column | str) -> Column:
    """Tokens split at white space, with every leading and trailing punctuation
    mark of a piece as a token of its own: '(stock' -> '(', 'stock';
    '10%!' -> '10', '%', '!'. Symbols such as '$' and '+' stay attached."""
    return F.flatten(F.transform(whitespace_pieces(text), _piece_tokens))


def normalize(tokens: Column | str, keep: str = NOT_TERM_CHAR) -> Column:
    """Lower-case each token, strip characters matching ``keep`` (by default
    anything but letters and '+'), and drop tokens left empty."""
    cleaned = F.transform(_col(tokens), lambda t: F.regexp_replace(F.lower(t), keep, ""))
    return F.filter(cleaned, lambda t: t != F.lit(""))


def lemma_map(pairs: Mapping[str, str]) -> Column:
    """Map literal of a (form -> lemma) dictionary."""
    forms = sorted(pairs)
    if not forms:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(f) for f in forms]), F.array(*[F.lit(pairs[f]) for f in forms])
    )


def lemmatize(tokens: Column | str, lemmas: Column) -> Column:
    """Replace each token by its lemma in the map ``lemmas``; unknown tokens pass."""
    return F.transform(_col(tokens), lambda t: F.coalesce(F.try_element_at(lemmas, t), t))


def remove_stopwords(tokens: Column | str, words: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats kept."""
    lowered = sorted({w.lower() for w in words})
    if not lowered:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def ngrams(tokens: Column | str, n: int = 2, delimiter: str = "_") -> Column:
    """All 1- to n-grams: the tokens, then each run of 2 adjacent tokens joined by
    ``delimiter``, and so on up to n. Grams never cross the array's ends."""
    t = _col(tokens)

    def gram(k: int):
        return lambda _x, i: F.array_join(F.slice(t, i + 1, k), delimiter)

    parts = [t]
    for k in range(2, n + 1):
        starts = F.slice(t, 1, F.greatest(F.size(t) - (k - 1), F.lit(0)))
        parts.append(F.transform(starts, gram(k)))
    return F.concat(*parts) if len(parts) > 1 else t
