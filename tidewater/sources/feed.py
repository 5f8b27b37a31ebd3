"""The paged inventory feed, replayed from its HTTP response log.

A slice is one (endpoint, country, request_day) of a configured country. It starts with a
token response; its pages form a chain in which each page's ``request_url`` equals the
previous page body's ``@odata.nextLink``. The chain starts at the page whose URL carries
no ``$skiptoken`` and ends at a page without a next link or with a non-200 status. A slice
fails when its token or any page of its chain has a status other than 200; a failed
slice is dropped whole, earlier pages included.

Only the chain walk needs sequential logic. It runs per slice in ``applyInPandas`` over
link metadata alone (ids, URLs and statuses, a few hundred bytes per page, never the
bodies); everything else is JVM-side. Each page is given its place in the fetch, from
record counts per page and slice, before its body is opened: the bodies are joined to
their places once, and records are neither shuffled nor sorted.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidewater.operators.relational import join_small

SLICE = ["endpoint", "country", "request_day"]

# Top-level record fields of the inventory-transaction entity with their types, and the
# two fields read from the nested InventDim object.
RECORD_FIELDS: dict[str, DataType] = {
    "@odata.etag": StringType(),
    "dataAreaId": StringType(),
    "InventTransId": StringType(),
    "Voucher": StringType(),
    "ItemId": StringType(),
    "Qty": DoubleType(),
    "CostAmount": DoubleType(),
    "TransDate": StringType(),
    "InventLocationId": StringType(),
}
DIM_FIELDS = ["InventSiteId", "InventBatchId"]

# The fields the range, day and country fetches keep, in order.
DEFAULT_FIELDS = ["InventTransId", "Voucher", "ItemId", "Qty", "TransDate"]

_PAGE_SCHEMA = StructType([StructField("@odata.nextLink", StringType()), StructField("value", ArrayType(StringType()))])

_WALK_SCHEMA = StructType(
    [
        StructField("endpoint", StringType()),
        StructField("country", StringType()),
        StructField("request_day", DateType()),
        StructField("response_id", LongType()),
        StructField("page_no", IntegerType()),
        StructField("is_last", BooleanType()),
    ]
)


RECORD = StructType(
    [StructField(n, t) for n, t in RECORD_FIELDS.items()]
    + [StructField("InventDim", StructType([StructField(n, StringType()) for n in DIM_FIELDS]))]
)


def feed_log(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Responses of the configured countries, with the country's configured position."""
    acc = accounts.select("country", F.col("position").cast("int").alias("position"))
    return join_small(responses, acc, "country")


def page_body() -> dict[str, Column]:
    """``next_url`` and ``n_records`` of a page response: null and 0 for any other, and for a
    body that is not a JSON object with a text link and a list of records."""
    body = F.when((F.col("kind") == "page") & (F.col("status") == 200), F.from_json("body", _PAGE_SCHEMA))
    return {"next_url": body["@odata.nextLink"], "n_records": F.when(body["value"].isNotNull(), F.size(body["value"])).otherwise(0)}


def page_links(log: DataFrame) -> DataFrame:
    """One row per page response with the next link of its body (null when the status
    is not 200 or the body is not a JSON object with a text link) and its record count."""
    body = page_body()
    return log.where(F.col("kind") == "page").select(
        *SLICE, "response_id", "request_url", "status", *[value.alias(name) for name, value in body.items()]
    )


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow one slice's chain from its first page; pages it never reaches get null."""
    pdf = pdf.sort_values("response_id", kind="stable")
    ids = pdf["response_id"].tolist()
    urls = pdf["request_url"].tolist()
    nexts = pdf["next_url"].tolist()
    first_by_url: dict[str, int] = {}
    for i, url in enumerate(urls):
        first_by_url.setdefault(url, i)
    head = next((i for i, u in enumerate(urls) if u is not None and "$skiptoken" not in u), None)
    page_no: list[object] = [None] * len(ids)
    is_last = [False] * len(ids)
    i, n, last = head, 1, None
    while i is not None and page_no[i] is None:
        page_no[i] = n
        last = i
        nxt = nexts[i]
        i = first_by_url.get(nxt) if isinstance(nxt, str) else None
        n += 1
    if last is not None:
        is_last[last] = True
    out = pdf[SLICE + ["response_id"]].copy()
    out["page_no"] = pd.array(page_no, dtype="Int32")
    out["is_last"] = is_last
    return out


def chain_order(links: DataFrame) -> DataFrame:
    """Each page's 1-based position in its slice's chain (null when unreached) and
    whether it is the final page reached. Only link metadata is shuffled."""
    meta = links.select(*SLICE, "response_id", "request_url", "next_url")
    return meta.groupBy(*SLICE).applyInPandas(_walk, _WALK_SCHEMA)


def chain_pages(log: DataFrame) -> DataFrame:
    """Page responses with their chain position, next link and last-page flag."""
    links = page_links(log)
    order = chain_order(links)
    return links.join(order, SLICE + ["response_id"], "left")


def slice_status(log: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per slice: whether it failed, the failing step and status, and the
    status-200 chain pages before the failure.

    The token status is that of the slice's first token response; a slice whose chain
    reaches a non-200 page fails at that page (a chain stops there).
    """
    tokens = (
        log.where(F.col("kind") == "token")
        .groupBy(*SLICE)
        .agg(F.min_by("status", "response_id").alias("token_status"))
    )
    chain = (
        pages.where(F.col("page_no").isNotNull())
        .groupBy(*SLICE)
        .agg(
            F.min(F.when(F.col("status") != 200, F.struct("page_no", "status"))).alias("bad"),
        )
    )
    slices = log.select(*SLICE, "position").distinct()
    s = slices.join(tokens, SLICE, "left").join(chain, SLICE, "left")
    token_bad = F.col("token_status").isNull() | (F.col("token_status") != 200)
    page_bad = F.col("bad").isNotNull()
    return s.select(
        *SLICE,
        "position",
        (~(token_bad | page_bad)).alias("slice_ok"),
        F.when(token_bad, F.lit("token")).when(page_bad, F.lit("page")).alias("stage"),
        F.when(token_bad, F.col("token_status")).when(page_bad, F.col("bad.status")).alias("status"),
        F.when(token_bad, F.lit(0)).when(page_bad, F.col("bad.page_no") - 1).cast("int").alias("pages_before"),
    )


def page_places(pages: DataFrame, status: DataFrame) -> DataFrame:
    """Each status-200 chain page with its slice's position and outcome, and the records
    before it in its slice and, over the slices that did not fail, in the whole fetch.

    The fetch runs by day, country position and endpoint. Its slices are one row each, so
    their single ordered window stays small whatever the record volume.
    """
    before = Window.partitionBy(*SLICE).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    chain = pages.where(F.col("page_no").isNotNull() & (F.col("status") == 200)).select(
        *SLICE, "response_id", "page_no", "n_records", F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("page_offset")
    )
    sizes = chain.groupBy(*SLICE).agg(F.sum("n_records").alias("n"))
    earlier = Window.orderBy("request_day", "position", "endpoint").rowsBetween(Window.unboundedPreceding, -1)
    counted = F.when(F.col("slice_ok"), F.col("n")).otherwise(0)
    slices = sizes.join(status.select(*SLICE, "position", "slice_ok"), SLICE).select(
        *SLICE, "position", "slice_ok", F.coalesce(F.sum(counted).over(earlier), F.lit(0)).alias("slice_offset")
    )
    return chain.join(slices, SLICE)


def _opened(log: DataFrame, record: DataType, pages: DataFrame | None, status: DataFrame | None) -> DataFrame:
    """Every record of the chain pages as ``rec``, read as the type ``record``, with its
    slice, page and ordinals. Bodies are joined to their pages' places, then opened."""
    if pages is None:
        pages = chain_pages(log)
    if status is None:
        status = slice_status(log, pages)
    bodies = log.where(F.col("kind") == "page").select("response_id", "body")
    value = F.from_json("body", StructType([StructField("value", ArrayType(record))]))["value"]
    placed = join_small(bodies, page_places(pages, status), "response_id")
    opened = placed.select(
        *SLICE, "position", "slice_ok", "page_no", "page_offset", "slice_offset", F.posexplode(value).alias("_pos", "rec")
    )
    rank = F.col("page_offset") + F.col("_pos") + 1
    return opened.select(
        *SLICE,
        "position",
        F.col("page_no").cast("int").alias("page_no"),
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        rank.cast("int").alias("rank"),
        F.when(F.col("slice_ok"), F.col("slice_offset") + rank).cast("bigint").alias("seq"),
        "slice_ok",
        "rec",
    )


def records(log: DataFrame, pages: DataFrame | None = None, status: DataFrame | None = None) -> DataFrame:
    """One row per record of every status-200 chain page, with slice, position, page and
    record numbers, ``slice_ok`` and every known record field; nested ``InventDim`` fields
    are flattened.

    ``page_no`` and ``record_no`` count from 1; ``rank`` is the record's position in its
    slice and ``seq`` that among the records of all slices that did not fail.
    """
    recs = _opened(log, RECORD, pages, status)
    fields = [F.col("rec").getField(n).alias("etag" if n == "@odata.etag" else n) for n in RECORD_FIELDS]
    fields += [F.col("rec").getField("InventDim").getField(n).alias(n) for n in DIM_FIELDS]
    return recs.select(*[c for c in recs.columns if c != "rec"], *fields)


def raw_records(log: DataFrame, pages: DataFrame | None = None, status: DataFrame | None = None) -> DataFrame:
    """As :func:`records`, but with all top-level fields in the map ``rec``, from exact
    name to text; :func:`record_field` reads one."""
    return _opened(log, MapType(StringType(), StringType()), pages, status)


def record_field(name: str) -> Column:
    """A top-level field of a raw record by exact, case-sensitive name; null where absent."""
    return F.try_element_at("rec", F.lit(name)).try_cast(RECORD_FIELDS.get(name, StringType()))


def fetch_rows(recs: DataFrame) -> DataFrame:
    """Records of slices that did not fail as fetch rows: the default fields, then
    ``Country`` and ``FetchDate`` (request_day at 00:00), then slice and ordinal columns."""
    return recs.where("slice_ok").select(
        *DEFAULT_FIELDS,
        F.col("country").alias("Country"),
        F.col("request_day").cast("timestamp_ntz").alias("FetchDate"),
        "endpoint",
        "request_day",
        "position",
        "page_no",
        "record_no",
        "rank",
        "seq",
    )
