"""Plain SQL statements (DuckDB dialect) that state what the jobs on takings and prices
return, over the input tables registered as views under their names."""

from tidewater.plans.blocks_sql import DATED_FILES_CTE, NUMBER, SPLIT_ROWS_CTE


def _number(value: str) -> str:
    return NUMBER.replace("X", value)


_CHECK_ROWS_CTE = f"""
WITH split AS ({SPLIT_ROWS_CTE} SELECT * FROM rows),
homes AS (
  SELECT fields['guestcheckid'] AS id, arg_min(file_name, (file_name, line_no)) AS file_name,
         arg_min(coalesce(fields['store'], ''), (file_name, line_no)) AS store,
         arg_min(coalesce(fields['business_date'], ''), (file_name, line_no)) AS business_date
  FROM split WHERE tag = 'SUM' AND fields['guestcheckid'] <> '' GROUP BY 1
),
counted AS (
  SELECT s.*, h.id, h.store, h.business_date
  FROM split s JOIN homes h ON h.id = s.fields['guestcheckid'] AND h.file_name = s.file_name
)
"""

_POS_TENDERS = DATED_FILES_CTE.replace("LIKE '%pos%'", "LIKE '%tender%'")
_FINANCE_TENDERS = _POS_TENDERS.replace("FROM pos_drops", "FROM tender_drops").replace("folder = 'db' AND ", "")

# Quoted values occur in remarks only, which are not needed: they are blanked before the split.
DECLARED_AND_RECORDED_SQL = _CHECK_ROWS_CTE + f""",
tender_lines AS (
  SELECT 'pos' AS source, * FROM ({_POS_TENDERS} SELECT file_name, line_no, line FROM lines)
  UNION ALL
  SELECT 'finance', * FROM ({_FINANCE_TENDERS} SELECT file_name, line_no, line FROM lines)
),
cells AS (
  SELECT source, file_name, line_no,
         string_split(regexp_replace(replace(replace(line, chr(13), ''), chr(65279), ''), '"[^"]*"', '', 'g'), ',') AS vals
  FROM tender_lines
),
heads AS (SELECT source, file_name, arg_min(vals, line_no) AS names, min(line_no) AS head_no FROM cells GROUP BY ALL),
declared AS (
  SELECT nullif(vals[list_position(names, 'store')], '') AS store,
         CAST(try_strptime(vals[list_position(names, 'business_date')], '%Y-%m-%d') AS DATE) AS business_date,
         nullif(vals[list_position(names, 'tender')], '') AS tender,
         {_number("vals[list_position(names, 'amount')]")} AS declared
  FROM cells JOIN heads USING (source, file_name)
  WHERE line_no > head_no AND list_has_all(names, ['store', 'business_date', 'tender', 'amount'])
),
recorded AS (
  SELECT nullif(store, '') AS store, CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE) AS business_date,
         nullif(fields['tender'], '') AS tender, {_number("fields['amount']")} AS recorded, id
  FROM counted WHERE tag = 'CTD'
)
SELECT store, business_date, tender, sum(declared) AS declared_amount, sum(recorded) AS recorded_amount,
       count(DISTINCT id) AS n_checks, coalesce(abs(sum(declared) - sum(recorded)) < 0.005, false) AS agrees
FROM (SELECT * FROM declared UNION ALL BY NAME SELECT * FROM recorded)
GROUP BY 1, 2, 3
"""

_STORE = "CASE WHEN strpos(file_name, 'pos_') > 0 THEN split_part(substr(file_name, strpos(file_name, 'pos_') + 4), '_', 1) END"
_DAY = "CAST(try_strptime(regexp_extract(file_name, '[^_]*$'), '%Y-%m-%d') AS DATE)"

OFF_MENU_SALES_SQL = _CHECK_ROWS_CTE + f""",
sold AS (
  SELECT {_STORE} AS store, fields['menu_item'] AS menu_item, {_DAY} AS day,
         {_number("fields['qty']")} AS qty, {_number("fields['price']")} AS price
  FROM counted WHERE tag = 'CMI'
),
menu AS (
  SELECT {_STORE} AS store, fields['menu_item'] AS menu_item, {_DAY} AS day,
         arg_max({_number("fields['price']")}, (file_name, line_no)) AS menu_price
  FROM split WHERE tag = 'MID' AND {_number("fields['price']")} IS NOT NULL GROUP BY ALL
),
priced AS (
  SELECT s.*, m.menu_price
  FROM sold s ASOF LEFT JOIN menu m ON s.store = m.store AND s.menu_item = m.menu_item AND s.day >= m.day
  WHERE qty IS NOT NULL AND price IS NOT NULL
)
SELECT store, menu_item, count(*) AS n_lines, count(*) FILTER (WHERE menu_price IS NULL) AS n_unlisted,
       count(*) FILTER (WHERE abs(price - menu_price) >= 0.005) AS n_off_price,
       sum(qty * price) FILTER (WHERE menu_price IS NOT NULL) AS charged_total, sum(qty * menu_price) AS menu_total
FROM priced GROUP BY 1, 2
"""
