"""Text column expressions: record tags, field splitting, file cleanup, missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens of pandas' CSV reader (its default ``na_values``), which the
# export consumers treat as null even when every column is read as text. An empty field
# is missing as well.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number after trimming: optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def record_tag(line: Column) -> Column:
    """The record type of a drop-file line: its first three characters, not its first field."""
    return F.substring(line, 1, 3)


def split_fields(line: Column) -> Column:
    """Split a line on the vertical bar; there is no quoting and empty fields stay ''."""
    return F.split(line, r"\|", -1)


def na_to_null(value: Column) -> Column:
    """Null for an empty value or an exact missing-value token; other text is kept."""
    return F.when(~value.isin(*NA_TOKENS), value)


def map_na_to_null(fields: Column) -> Column:
    """Apply :func:`na_to_null` to every value of a ``map<string,string>`` column."""
    return F.transform_values(fields, lambda _k, v: na_to_null(v))


def plain_number(value: Column) -> Column:
    """The value as a double when it is a plain decimal after trimming, else null."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), trimmed.try_cast("double"))
