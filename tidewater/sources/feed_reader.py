"""The paged inventory feed as a Spark data source that reads while it requests.

One task fetches one slice: an address, a country and a day. The day's bounds, the wanted
fields and the number of records go with the request, so the feed sends nothing else. Slices
that a condition on ``Country`` or ``FetchDate`` rules out are never requested, as Spark hands
such conditions to the source when it plans the query.

How requests are made is up to the caller: a function that takes a slice and a URL, or no URL
for the token, and answers with a status and a body. It runs in the tasks, so it must be
picklable. Each call of :func:`read_feed` registers the source anew for its function.
"""

from __future__ import annotations

import datetime as dt
import json
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual,
)
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from tidewater.sources.feed import RECORD_FIELDS

_COMPARE = {
    EqualTo: operator.eq, EqualNullSafe: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt, LessThanOrEqual: operator.le, In: lambda value, among: value in among,
}


@dataclass(frozen=True)
class Slice(InputPartition):
    """One address, country and day of the feed."""

    endpoint: str
    country: str
    day: dt.date


#: Asks for a slice's page by URL, or for its token without one; gives the status and the body.
Fetch = Callable[[Slice, str | None], tuple[int, str]]


def request_url(part: Slice, fields: Sequence[str], limit: int | None, date_field: str = "TransDate") -> str:
    """The first request of a slice."""
    url = f"{part.endpoint}?$filter={date_field} ge {part.day}T00:00:00Z and {date_field} le {part.day}T23:59:59Z"
    return url + (f"&$top={limit}" if limit is not None else "") + f"&$select={','.join(fields)}"


def _typed(value: object, kind: object) -> object:
    if isinstance(kind, DoubleType):
        return float(value) if isinstance(value, (int, float)) else None
    return value if value is None or isinstance(value, str) else json.dumps(value)


class _FeedReader(DataSourceReader):
    def __init__(self, fetch: Fetch, slices: Sequence[Slice], fields: Sequence[str], limit: int | None) -> None:
        self.fetch, self.slices, self.fields, self.limit = fetch, list(slices), list(fields), limit

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        known = {("Country",): lambda s: s.country, ("FetchDate",): lambda s: dt.datetime.combine(s.day, dt.time())}
        for f in filters:
            if type(f) in _COMPARE and f.attribute in known:
                holds, value = _COMPARE[type(f)], known[f.attribute]
                self.slices = [s for s in self.slices if holds(value(s), f.value)]
        return filters  # Spark checks the rows once more, which costs little

    def partitions(self) -> list[Slice]:
        # Spark needs one partition at least; an empty one requests nothing.
        return self.slices or [InputPartition(None)]

    def read(self, part: Slice) -> Iterator[tuple]:
        if not isinstance(part, Slice):
            return
        url = request_url(part, self.fields, self.limit)
        place = (part.endpoint, part.country, dt.datetime.combine(part.day, dt.time()))
        failed = lambda stage, status: (*place, None, *[None] * len(self.fields), url, stage, status)
        status, _ = self.fetch(part, None)
        if status != 200:
            yield failed("token", status)
            return
        # A slice that fails late is dropped whole, so its records wait for its last page.
        records: list[dict] = []
        page: str | None = url
        while page is not None:
            status, body = self.fetch(part, page)
            if status != 200:
                yield failed("page", status)
                return
            answer = json.loads(body)
            records += answer.get("value") or []
            page = answer.get("@odata.nextLink")
        kinds = [RECORD_FIELDS.get(f) for f in self.fields]
        for number, record in enumerate(records, 1):
            yield (*place, number, *[_typed(record.get(f), k) for f, k in zip(self.fields, kinds, strict=True)], url, None, None)


def read_feed(spark: SparkSession, fetch: Fetch, slices: Sequence[Slice], fields: Sequence[str], limit: int | None = None) -> DataFrame:
    """``endpoint, Country, FetchDate, record_no``, the ``fields`` and ``request_url`` of every
    record that the feed sends for the slices, at most ``limit`` for each.

    A slice whose token or a page of which is refused gives a single row instead, with the
    failing step in ``failed_stage`` and its status in ``failed_status``; both are null
    otherwise. A field that a record lacks is null.
    """
    schema = StructType(
        [StructField("endpoint", StringType()), StructField("Country", StringType()), StructField("FetchDate", TimestampNTZType())]
        + [StructField("record_no", IntegerType())]
        + [StructField(f, RECORD_FIELDS.get(f, StringType())) for f in fields]
        + [StructField("request_url", StringType()), StructField("failed_stage", StringType()), StructField("failed_status", IntegerType())]
    )

    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_feed"

        def schema(self) -> StructType:
            return schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return _FeedReader(fetch, slices, fields, limit)

    # Without this setting Spark refuses a source that takes conditions.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedFeed)
    return spark.read.format("paged_feed").load()
