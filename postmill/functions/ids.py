"""Base-36 record ids.

Ids are strings of digits 0-9 and letters a-z (case ignored) whose numeric
value orders records by creation: 'z' (35) precedes '10' (36).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 12 base-36 digits fit a signed 64-bit integer (36**12 < 2**63).
BASE36_PATTERN = r"^[0-9A-Za-z]{1,12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base36_valid(id_col: Column | str) -> Column:
    """True when the id is 1 to 12 base-36 digits; false for null or anything else."""
    return F.coalesce(_col(id_col).rlike(BASE36_PATTERN), F.lit(False))


def base36_to_long(id_col: Column | str) -> Column:
    """Numeric value of a base-36 id, null when the id is not valid.

    ``conv`` alone reads a prefix of a malformed id ('ab_c' as 'ab'), so the
    pattern check guards it.
    """
    c = _col(id_col)
    return F.when(base36_valid(c), F.conv(c, 36, 10).cast("long"))

