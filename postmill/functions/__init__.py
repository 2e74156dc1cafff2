"""Column expressions: ids, calendar arithmetic and text stages."""

from postmill.functions.ids import base36_to_long, base36_valid
from postmill.functions.text import (
    document,
    lemma_map,
    lemmatize,
    ngrams,
    normalize,
    remove_stopwords,
    tokenize,
    whitespace_pieces,
)
from postmill.functions.time import (
    epoch_of_date,
    epoch_to_day_string,
    iso_to_epoch,
    parse_day,
    utc_date,
    week_start,
    week_start_of_epoch,
)

__all__ = [
    "base36_to_long",
    "base36_valid",
    "document",
    "lemma_map",
    "lemmatize",
    "ngrams",
    "normalize",
    "remove_stopwords",
    "tokenize",
    "whitespace_pieces",
    "epoch_of_date",
    "epoch_to_day_string",
    "iso_to_epoch",
    "parse_day",
    "utc_date",
    "week_start",
    "week_start_of_epoch",
]
