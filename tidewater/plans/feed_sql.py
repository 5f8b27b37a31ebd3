"""Plain SQL statements (DuckDB dialect) that state what the feed and warehouse jobs return.

They run over the input tables registered as views under their own names and serve as
an independent statement of each job's result in the tests: the page chain is followed
with a recursive query, records come from ``json_each``, and orderings use windows.
"""

# The records of every chain page, with slice, ordinals and slice outcome.
FEED_RECORDS_CTE = """
WITH RECURSIVE
log AS (
  SELECT r.*, a.position FROM feed_responses r JOIN feed_accounts a USING (country)
),
pages AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN json_extract_string(body, '$."@odata.nextLink"') END AS next_url
  FROM log WHERE kind = 'page'
),
first_by_url AS (
  SELECT endpoint, country, request_day, request_url, min(response_id) AS rid
  FROM pages GROUP BY ALL
),
heads AS (
  SELECT endpoint, country, request_day, min(response_id) AS rid
  FROM pages WHERE request_url NOT LIKE '%$skiptoken%' GROUP BY ALL
),
chain(endpoint, country, request_day, rid, page_no) AS (
  SELECT endpoint, country, request_day, rid, 1 FROM heads
  UNION ALL
  SELECT c.endpoint, c.country, c.request_day, f.rid, c.page_no + 1
  FROM chain c
  JOIN pages p ON p.response_id = c.rid
  JOIN first_by_url f ON f.endpoint = c.endpoint AND f.country = c.country
       AND f.request_day = c.request_day AND f.request_url = p.next_url
  WHERE c.page_no < 100000
),
chain_pages AS (
  SELECT p.*, c.page_no FROM pages p JOIN chain c ON c.rid = p.response_id
),
tokens AS (
  SELECT endpoint, country, request_day, arg_min(status, response_id) AS token_status
  FROM log WHERE kind = 'token' GROUP BY ALL
),
bad AS (
  SELECT endpoint, country, request_day, min(page_no) AS bad_page
  FROM chain_pages WHERE status <> 200 GROUP BY ALL
),
slices AS (
  SELECT DISTINCT s.endpoint, s.country, s.request_day, s.position,
         coalesce(t.token_status = 200, false) AND b.bad_page IS NULL AS slice_ok,
         t.token_status, b.bad_page,
         (SELECT status FROM chain_pages x WHERE x.endpoint = s.endpoint AND x.country = s.country
            AND x.request_day = s.request_day AND x.page_no = b.bad_page) AS bad_status
  FROM log s
  LEFT JOIN tokens t USING (endpoint, country, request_day)
  LEFT JOIN bad b USING (endpoint, country, request_day)
),
recs AS (
  SELECT p.endpoint, p.country, p.request_day, p.page_no,
         CAST(j.key AS INTEGER) + 1 AS record_no, j.value AS rec
  FROM chain_pages p, json_each(p.body, '$.value') j
  WHERE p.status = 200
),
records AS (
  SELECT r.endpoint, r.country, r.request_day, s.position, r.page_no, r.record_no, s.slice_ok,
         json_extract_string(rec, '$."@odata.etag"') AS etag,
         json_extract_string(rec, '$.dataAreaId') AS dataAreaId,
         json_extract_string(rec, '$.InventTransId') AS InventTransId,
         json_extract_string(rec, '$.Voucher') AS Voucher,
         json_extract_string(rec, '$.ItemId') AS ItemId,
         TRY_CAST(json_extract_string(rec, '$.Qty') AS DOUBLE) AS Qty,
         TRY_CAST(json_extract_string(rec, '$.CostAmount') AS DOUBLE) AS CostAmount,
         json_extract_string(rec, '$.TransDate') AS TransDate,
         json_extract_string(rec, '$.InventLocationId') AS InventLocationId,
         json_extract_string(rec, '$.InventDim.InventSiteId') AS InventSiteId,
         json_extract_string(rec, '$.InventDim.InventBatchId') AS InventBatchId,
         json_extract_string(rec, '$.BatchNo') AS BatchNo
  FROM recs r JOIN slices s USING (endpoint, country, request_day)
),
fetched AS (
  SELECT InventTransId, Voucher, ItemId, Qty, TransDate, country AS Country,
         CAST(request_day AS TIMESTAMP) AS FetchDate, endpoint, request_day, position,
         page_no, record_no, BatchNo,
         row_number() OVER (ORDER BY request_day, position, endpoint, page_no, record_no) AS seq,
         row_number() OVER (PARTITION BY endpoint, country, request_day ORDER BY page_no, record_no) AS rank
  FROM records
  WHERE slice_ok AND request_day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
)
"""

ROW = "InventTransId, Voucher, ItemId, Qty, TransDate, Country, FetchDate"

CHAIN_RECORDS_SQL = FEED_RECORDS_CTE + """
SELECT endpoint, country, request_day, page_no, record_no, etag, dataAreaId, InventTransId,
       Voucher, ItemId, Qty, CostAmount, TransDate, InventLocationId, InventSiteId, InventBatchId,
       slice_ok
FROM records
"""

FAILED_SLICES_SQL = FEED_RECORDS_CTE + """
SELECT endpoint, country, request_day,
       CASE WHEN coalesce(token_status = 200, false) THEN 'page' ELSE 'token' END AS stage,
       CASE WHEN coalesce(token_status = 200, false) THEN bad_status ELSE token_status END AS status,
       CASE WHEN coalesce(token_status = 200, false) THEN bad_page - 1 ELSE 0 END AS pages_before
FROM slices WHERE NOT slice_ok
"""

PAGE_POSITIONS_SQL = FEED_RECORDS_CTE + """
SELECT p.response_id, p.endpoint, p.country, p.request_day, c.page_no, p.next_url,
       coalesce(c.page_no = (SELECT max(page_no) FROM chain x WHERE x.endpoint = p.endpoint
                             AND x.country = p.country AND x.request_day = p.request_day), false) AS is_last
FROM pages p LEFT JOIN chain c ON c.rid = p.response_id
"""

FIRST_ROW_PER_TRANSACTION_SQL = FEED_RECORDS_CTE + f"""
SELECT {ROW} FROM fetched
QUALIFY row_number() OVER (PARTITION BY InventTransId ORDER BY seq) = 1
"""

FIRST_DAY_ROWS_SQL = FEED_RECORDS_CTE.replace(
    "WHERE slice_ok AND request_day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'",
    "WHERE slice_ok AND request_day = (SELECT min(request_day) FROM feed_responses)",
) + f"""
SELECT {ROW}, seq FROM fetched
"""

COUNTRY_DISTINCT_ROWS_SQL = FEED_RECORDS_CTE + f"""
SELECT DISTINCT {ROW} FROM fetched WHERE Country = 'TH'
"""

FIRST_RECORDS_PER_SLICE_SQL = FEED_RECORDS_CTE.replace(
    "WHERE slice_ok AND request_day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'", "WHERE slice_ok"
) + f"""
SELECT {ROW}, endpoint, request_day, CAST(rank AS INTEGER) AS rank FROM fetched WHERE rank <= 100
"""

IN_DAY_RECORDS_SQL = FEED_RECORDS_CTE.replace(
    "WHERE slice_ok AND request_day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'", "WHERE slice_ok"
) + f"""
SELECT {ROW}, endpoint, request_day, page_no, record_no FROM fetched
WHERE TRY_CAST(regexp_replace(TransDate, 'Z$', '') AS TIMESTAMP)
      BETWEEN CAST(request_day AS TIMESTAMP) AND CAST(request_day AS TIMESTAMP) + INTERVAL 86399 SECOND
  AND regexp_matches(TransDate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z?$')
"""

LISTED_FIELDS_SQL = FEED_RECORDS_CTE.replace(
    "WHERE slice_ok AND request_day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'", "WHERE slice_ok"
) + """
SELECT ItemId, Qty, BatchNo, Country, FetchDate FROM fetched
"""

FIRST_ROW_PER_VOUCHER_SQL = FEED_RECORDS_CTE + f"""
SELECT {ROW}, seq FROM fetched
QUALIFY row_number() OVER (PARTITION BY Voucher ORDER BY seq) = 1
"""

DISTINCT_FETCH_ROWS_SQL = FEED_RECORDS_CTE + f"""
SELECT DISTINCT {ROW} FROM fetched
"""

QTY_BY_COUNTRY_DAY_SQL = FEED_RECORDS_CTE + """,
kept AS (
  SELECT * FROM fetched QUALIFY row_number() OVER (PARTITION BY InventTransId ORDER BY seq) = 1
)
SELECT Country,
       CAST(TRY_CAST(regexp_replace(TransDate, 'Z$', '') AS TIMESTAMP) AS DATE) AS trans_day,
       count(*) AS n_rows, count(*) - count(Qty) AS n_null_qty, sum(Qty) AS total_qty
FROM kept GROUP BY ALL
"""

DUPLICATE_IDS_SQL = FEED_RECORDS_CTE + """
SELECT InventTransId, count(*) AS n_copies, count(DISTINCT FetchDate) AS n_days,
       count(DISTINCT Country) AS n_countries,
       count(DISTINCT struct_pack(Voucher, ItemId, Qty, TransDate)) AS n_variants
FROM fetched WHERE InventTransId IS NOT NULL
GROUP BY InventTransId HAVING count(*) > 1
"""

NEW_IDS_ONLY_SQL = FEED_RECORDS_CTE + f"""
SELECT {ROW}, seq FROM fetched f
WHERE InventTransId IS NULL
   OR (NOT EXISTS (SELECT 1 FROM loaded_transactions t WHERE t.InventTransId = f.InventTransId)
       AND seq = (SELECT min(seq) FROM fetched g WHERE g.InventTransId = f.InventTransId))
"""

SCHEMAS_SORTED_SQL = "SELECT schema_name FROM db_schemas ORDER BY schema_name"

PUBLIC_TABLES_SQL = "SELECT table_name, table_type FROM db_catalog WHERE table_schema = 'public'"


SALES_RECORDS_SQL = """
SELECT '/data/SalesOrders' AS entity, 'o_orderdate' AS date_field, date_trunc('day', o_orderdate) AS FetchDate,
       o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM orders WHERE o_orderdate - date_trunc('day', o_orderdate) <= INTERVAL '23:59:59'
UNION ALL
SELECT '/data/SalesOrderLines', 'l_shipdate', date_trunc('day', l_shipdate), NULL, NULL, NULL, NULL, NULL, NULL,
       l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       l_returnflag, l_linestatus, l_shipdate
FROM lineitem WHERE l_shipdate - date_trunc('day', l_shipdate) <= INTERVAL '23:59:59'
"""

STALE_ROWS_SQL = f"""
WITH sent AS ({FIRST_ROW_PER_TRANSACTION_SQL}),
timed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(TransDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9:]{{8}}([.][0-9]+)?Z')
         THEN TRY_CAST(replace(TransDate, 'Z', '') AS TIMESTAMP) END AS TransDate)
  FROM sent WHERE InventTransId IS NOT NULL
),
compared AS (
  SELECT t.Voucher, t.InventTransId, t.LoadedAt,
         list_filter([
           CASE WHEN t.Voucher IS DISTINCT FROM s.Voucher THEN 'Voucher' END,
           CASE WHEN t.ItemId IS DISTINCT FROM s.ItemId THEN 'ItemId' END,
           CASE WHEN t.Qty IS DISTINCT FROM s.Qty THEN 'Qty' END,
           CASE WHEN t.TransDate IS DISTINCT FROM s.TransDate THEN 'TransDate' END,
           CASE WHEN t.Country IS DISTINCT FROM s.Country THEN 'Country' END
         ], lambda x: x IS NOT NULL) AS changed,
         s.Voucher AS feed_Voucher, s.ItemId AS feed_ItemId, s.Qty AS feed_Qty, s.TransDate AS feed_TransDate,
         s.Country AS feed_Country
  FROM loaded_transactions t JOIN timed s USING (InventTransId)
)
SELECT * FROM compared WHERE len(changed) > 0
"""
