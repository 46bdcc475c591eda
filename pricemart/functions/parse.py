"""Column expressions that parse and normalise raw text fields.

Raw sale lines hold every field as text. The rules here are strict on purpose:
only ISO dates and dot-decimal numbers are accepted, so that a malformed value
becomes NULL instead of a silently different number or date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written YYYY-MM-DD, nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A decimal number with an optional sign and an optional dot fraction.
DOT_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Leading or trailing white space, as Python's str.strip() removes it.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """The text as a date when it is a valid YYYY-MM-DD date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(c: str | Column) -> Column:
    """True when the text is a valid YYYY-MM-DD date (NULL text gives false)."""
    return parse_iso_date(c).isNotNull()


def parse_dot_decimal(c: str | Column) -> Column:
    """The text as a double when it is a dot-decimal number or `NaN`, else NULL.

    Decimal commas, exponents, surrounding spaces and empty text give NULL.
    """
    c = _col(c)
    return (
        F.when(c == F.lit("NaN"), F.lit(float("nan")))
        .when(c.rlike(DOT_DECIMAL_PATTERN), c.try_cast("double"))
    )


def strip_ws(c: str | Column) -> Column:
    """The text without leading and trailing white space (NULL stays NULL)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def is_padded(c: str | Column) -> Column:
    """True when the text has leading or trailing white space."""
    return _col(c).rlike(EDGE_SPACE_PATTERN)


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of a row's values that also tells which of them are NULL."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())], F.lit(seed))
