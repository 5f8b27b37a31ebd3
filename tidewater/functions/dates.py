"""Date column expressions: dates inside file names and object keys, day ranges, instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name_tail(name: Column) -> Column:
    """The text after the last '_' of a file name (the whole name when it has none)."""
    return F.substring_index(name, "_", -1)


def file_name_date(name: Column) -> Column:
    """The business date at the end of a file name, or null.

    The tail after the last '_' must be year-month-day with '-' separators, month and day
    with or without a leading zero and nothing else; impossible dates give null.
    """
    tail = file_name_tail(name)
    return F.when(
        tail.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
        F.try_to_date(tail, "yyyy-M-d"),
    )


def export_key_day(key: Column, datasets: list[str]) -> tuple[Column, Column]:
    """(dataset, day) of an export object key ``{dataset}-export-{dd-mm-YYYY}{suffix}``.

    Both are null when the key starts with no listed dataset or no valid day.
    """
    alternatives = "|".join(_regex_quote(d) for d in datasets)
    pattern = rf"^({alternatives})-export-([0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}})"
    dataset = F.regexp_extract(key, pattern, 1)
    day = F.try_to_date(F.regexp_extract(key, pattern, 2), "dd-MM-yyyy")
    ok = (dataset != "") & day.isNotNull()
    return F.when(ok, dataset), F.when(ok, day)


def date_series(start: dt.date, end: dt.date) -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty when the range is reversed."""
    if start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 UTC instant such as ``2024-01-02T21:30:12.399Z`` as a timestamp_ntz.

    The trailing zone is dropped and the fraction kept; other text gives null.
    """
    cleaned = F.regexp_replace(text, r"(Z|[+-]00:?00)$", "")
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-]00:?00)?$"
    return F.when(text.rlike(iso), cleaned.try_cast("timestamp_ntz"))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
