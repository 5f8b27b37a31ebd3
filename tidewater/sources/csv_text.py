"""CSV records with standard double-quote rules, whatever file they come from."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator


def records(text: io.TextIOBase) -> Iterator[list[str]]:
    """CSV records with fields of any length, which may hold commas and line breaks when
    quoted; blank lines are not records."""
    return (rec for _, rec in _numbered(text) if rec)


def file_records(body: bytes) -> Iterator[tuple[int, list[str]]]:
    """The records of a whole UTF-8 file, each with the number of the line it starts on.

    A leading byte order mark and white space at either end of the file are no part of a
    field, and lines of white space are no records. Lines may end as on any system.
    """
    text = body.decode("utf-8-sig")
    start = text[: len(text) - len(text.lstrip())]
    before = sum(1 for line in io.StringIO(start, newline="") if line.endswith(("\n", "\r")))
    for number, rec in _numbered(io.StringIO(text.strip(), newline="")):
        if len(rec) > 1 or (rec and rec[0].strip()):
            yield before + number, rec


def _numbered(text: io.TextIOBase) -> Iterator[tuple[int, list[str]]]:
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(text)
    number = 1
    for rec in reader:
        yield number, rec
        number = reader.line_num + 1
