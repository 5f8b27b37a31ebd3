"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tidewater.functions.dates import (
    date_series,
    export_key_day,
    file_name_date,
    file_name_tail,
    iso_instant,
)
from tidewater.functions.text import (
    NA_TOKENS,
    map_na_to_null,
    na_to_null,
    plain_number,
    record_tag,
    split_fields,
)

__all__ = [
    "NA_TOKENS",
    "date_series",
    "export_key_day",
    "file_name_date",
    "file_name_tail",
    "iso_instant",
    "map_na_to_null",
    "na_to_null",
    "plain_number",
    "record_tag",
    "split_fields",
]
