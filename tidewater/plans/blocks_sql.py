"""Plain SQL statements (DuckDB dialect) that state what the drop-file selection and
line-scan jobs return, over the input tables registered as views under their names.
The tests compare the jobs with them."""

# White space as removed from the two ends of a file: ASCII and Unicode spaces.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DATED_FILES_CTE = r"""
WITH named AS (
  SELECT folder, file_name, size, body, regexp_extract(file_name, '[^_]*$') AS tail FROM pos_drops
),
dated AS (
  SELECT *, CASE WHEN regexp_matches(tail, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                 THEN CAST(try_strptime(tail, '%Y-%m-%d') AS DATE) END AS file_date
  FROM named
),
selected AS (
  SELECT * FROM dated
  WHERE folder = 'db' AND file_name LIKE '%pos%'
    AND file_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
),
decoded AS (
  SELECT file_name, size, try(decode(body)) AS text FROM selected
),
status AS (
  SELECT *, CASE WHEN text IS NULL THEN 'not_utf8'
                 WHEN regexp_matches(text, '^WS*$') THEN 'empty' ELSE 'ok' END AS status
  FROM decoded
),
raw_lines AS (
  SELECT file_name, unnest(string_split(text, chr(10))) AS raw,
         unnest(generate_series(1, len(string_split(text, chr(10))))) AS line_no
  FROM status WHERE status = 'ok'
),
kept AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, raw,
         line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first,
         line_no = max(line_no) OVER (PARTITION BY file_name) AS is_last
  FROM raw_lines WHERE NOT regexp_matches(raw, '^WS*$')
),
lines AS (
  SELECT file_name, line_no,
         CASE WHEN is_last THEN regexp_replace(CASE WHEN is_first THEN regexp_replace(raw, '^WS+', '') ELSE raw END, 'WS+$', '')
              WHEN is_first THEN regexp_replace(raw, '^WS+', '') ELSE raw END AS line
  FROM kept
)
""".replace("WS", _WS)

SELECTED_FILES_SQL = DATED_FILES_CTE + """
SELECT file_name, file_date, size FROM selected
"""

NAME_DATES_SQL = DATED_FILES_CTE + """
SELECT folder, file_name, tail, file_date FROM dated
"""

TAGGED_LINES_SQL = DATED_FILES_CTE + """
SELECT file_name, line_no, line, left(line, 3) AS datablock FROM lines
"""

UNREADABLE_FILES_SQL = DATED_FILES_CTE + """
SELECT file_name, status AS reason, size FROM status WHERE status <> 'ok'
"""

UNKNOWN_TAGS_SQL = DATED_FILES_CTE + """
SELECT left(line, 3) AS datablock, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       min(file_name) AS first_file, arg_min(line, (file_name, line_no)) AS sample
FROM lines
WHERE left(line, 3) NOT IN ('SUM', 'OTS', 'CHR', 'CMI', 'CTD', 'CDC', 'MID', 'KDS')
GROUP BY 1
"""

TAG_PROFILE_SQL = DATED_FILES_CTE + """
SELECT left(line, 3) AS tag, count(*) AS n_lines,
       CAST(max(len(string_split(line, '|'))) AS INTEGER) AS width,
       arg_min(string_split(line, '|'), (file_name, line_no)) AS first_record
FROM lines
WHERE left(line, 3) IN ('SUM', 'OTS', 'CHR', 'CMI', 'CTD', 'CDC', 'MID', 'KDS')
GROUP BY 1
"""

# The per-tag split: each tag's first line (in file name, line order) names the columns;
# repeated header lines and the first line are not data.
SPLIT_ROWS_CTE = DATED_FILES_CTE + r""",
routed AS (
  SELECT file_name, line_no, line, left(line, 3) AS tag, string_split(line, '|') AS f
  FROM lines WHERE left(line, 3) IN ('SUM', 'OTS', 'CHR', 'CMI', 'CTD', 'CDC', 'MID', 'KDS')
),
heads AS (
  SELECT tag, arg_min(f, (file_name, line_no)) AS header, min((file_name, line_no)) AS first_at,
         max(len(f)) AS w
  FROM routed GROUP BY tag
),
tag_names AS (
  SELECT tag, first_at, greatest(w, len(header)) AS width,
         list_transform(range(0, greatest(w, len(header))),
           lambda i: CASE WHEN i >= len(header) OR trim(header[i + 1]) = '' OR list_contains(header[1:i], header[i + 1])
                     THEN '_c' || i ELSE header[i + 1] END) AS names
  FROM heads
),
split AS (
  SELECT r.tag, r.file_name, r.line_no, r.f, n.names, n.width,
         (r.file_name, r.line_no) = n.first_at AS is_first,
         coalesce(f[list_position(n.names, 'index')] = 'index', false)
           OR (r.tag = 'KDS' AND coalesce(f[list_position(n.names, 'guestcheckid')] = 'guestcheckid', false)) AS repeated
  FROM routed r JOIN tag_names n USING (tag)
),
rows AS (
  SELECT tag, file_name, line_no,
         map_from_entries(list_transform(range(0, width), lambda i: {'k': names[i + 1], 'v': f[i + 1]})) AS fields
  FROM split WHERE NOT is_first AND NOT repeated
)
"""

SPLIT_ROWS_SQL = SPLIT_ROWS_CTE + """
SELECT tag, file_name, line_no, fields FROM rows
"""

ROUTED_LINES_SQL = SPLIT_ROWS_CTE + """
SELECT tag, file_name, line_no, line FROM routed
"""

LINE_ROLES_SQL = SPLIT_ROWS_CTE + """
SELECT l.file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE d.line_no IS NOT NULL) AS n_data,
       count(*) FILTER (WHERE d.line_no IS NULL AND left(l.line, 3) IN ('SUM', 'OTS', 'CHR', 'CMI', 'CTD', 'CDC', 'MID', 'KDS')) AS n_headers,
       count(*) FILTER (WHERE left(l.line, 3) NOT IN ('SUM', 'OTS', 'CHR', 'CMI', 'CTD', 'CDC', 'MID', 'KDS')) AS n_unknown
FROM lines l LEFT JOIN rows d ON d.file_name = l.file_name AND d.line_no = l.line_no
GROUP BY l.file_name
"""

NUMBER = r"CASE WHEN regexp_matches(trim(X), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(X) AS DOUBLE) END"

CHECK_TOTALS_SQL = SPLIT_ROWS_CTE + f"""
SELECT fields['store'] AS store, fields['business_date'] AS business_date, count(*) AS n_rows,
       count(DISTINCT fields['guestcheckid']) AS n_checks,
       sum({NUMBER.replace('X', "fields['net']")}) AS net_total,
       sum({NUMBER.replace('X', "fields['tax']")}) AS tax_total,
       sum({NUMBER.replace('X', "fields['covers']")}) AS covers_total
FROM rows WHERE tag = 'SUM' GROUP BY 1, 2
"""

KITCHEN_TIMES_SQL = SPLIT_ROWS_CTE + f""",
kds AS (
  SELECT CASE WHEN strpos(file_name, 'pos_') > 0
              THEN split_part(substr(file_name, strpos(file_name, 'pos_') + 4), '_', 1) END AS store,
         fields['station'] AS station, {NUMBER.replace('X', "fields['bump_secs']")} AS secs
  FROM rows WHERE tag = 'KDS'
)
SELECT store, station, count(*) AS n_records, count(secs) AS n_timed,
       avg(secs) AS avg_bump_secs, max(secs) AS max_bump_secs
FROM kds GROUP BY 1, 2
"""

# Dated tender CSV files: readable files, their header (first non-blank line) and records
# matched to it by column name.
TENDER_CTE = DATED_FILES_CTE.replace("file_name LIKE '%pos%'", "file_name LIKE '%tender%'") + r""",
heads AS (
  SELECT file_name, arg_min(line, line_no) AS head, min(line_no) AS head_no FROM lines GROUP BY file_name
),
records AS (
  SELECT l.file_name, string_split(h.head, ',') AS names, string_split(l.line, ',') AS vals
  FROM lines l JOIN heads h USING (file_name) WHERE l.line_no > h.head_no
),
tender_rows AS (
  SELECT file_name,
         nullif(vals[list_position(names, 'store')], '') AS store,
         CAST(nullif(vals[list_position(names, 'business_date')], '') AS DATE) AS business_date,
         nullif(vals[list_position(names, 'tender')], '') AS tender,
         CAST(nullif(vals[list_position(names, 'amount')], '') AS DOUBLE) AS amount,
         CAST(nullif(vals[list_position(names, 'checks')], '') AS INTEGER) AS checks
  FROM records
)
"""

COLUMN_SETS_SQL = TENDER_CTE + """
SELECT list_sort(string_split(head, ',')) AS columns, count(*) AS n_files, min(file_name) AS first_file
FROM heads GROUP BY 1
"""

TENDER_REJECTS_SQL = TENDER_CTE + """,
file_heads AS (
  SELECT h.file_name, s.size, string_split(h.head, ',') AS names
  FROM heads h JOIN status s USING (file_name)
),
judged AS (
  SELECT *, list_sort(names) AS cols,
         len(list_distinct(names)) <> len(names)
           OR list_bool_or(list_transform(names, lambda x: trim(x) = '')) AS bad
  FROM file_heads
),
winner AS (
  SELECT cols FROM judged WHERE NOT bad
  GROUP BY cols ORDER BY count(*) DESC, min(file_name) LIMIT 1
)
SELECT file_name, status AS reason, size FROM status WHERE status <> 'ok'
UNION ALL
SELECT file_name, 'bad_header', size FROM judged WHERE bad
UNION ALL
SELECT file_name, 'column_set', size FROM judged
WHERE NOT bad AND cols NOT IN (SELECT cols FROM winner)
"""

TENDER_ROWS_SQL = TENDER_CTE + """
SELECT file_name, store, business_date, tender, amount, checks FROM tender_rows
"""

TENDER_TOTALS_SQL = TENDER_CTE + """
SELECT store, tender, count(*) AS n_rows, sum(amount) AS amount_total, sum(checks) AS checks_total,
       min(business_date) AS first_day, max(business_date) AS last_day
FROM tender_rows GROUP BY 1, 2
"""

POSITIONAL_ROWS_SQL = SPLIT_ROWS_CTE + """,
widths AS (SELECT tag, len(arg_min(f, (file_name, line_no))) AS n FROM routed GROUP BY tag)
SELECT r.tag, r.file_name, r.line_no, list_transform(range(0, w.n), lambda i: r.f[i + 1]) AS cols
FROM routed r JOIN widths w USING (tag)
"""

HEADER_DRIFT_SQL = SPLIT_ROWS_CTE + """,
firsts AS (SELECT tag, arg_min(f, (file_name, line_no)) AS fh FROM routed GROUP BY tag),
drifted AS (
  SELECT r.tag, r.file_name, r.line_no, r.f, x.fh
  FROM routed r JOIN firsts x USING (tag)
  WHERE r.f[2] = x.fh[2] AND r.f <> x.fh
)
SELECT tag, file_name, arg_min(f, line_no) AS header, any_value(fh) AS first_header
FROM drifted GROUP BY tag, file_name
"""

MENU_SALES_SQL = SPLIT_ROWS_CTE + f""",
cmi AS (
  SELECT CASE WHEN strpos(file_name, 'pos_') > 0
              THEN split_part(substr(file_name, strpos(file_name, 'pos_') + 4), '_', 1) END AS store,
         fields['menu_item'] AS menu_item,
         {NUMBER.replace('X', "fields['qty']")} AS qty,
         {NUMBER.replace('X', "fields['price']")} AS price
  FROM rows WHERE tag = 'CMI'
)
SELECT store, menu_item, count(*) AS n_lines, sum(qty) AS qty_total, sum(qty * price) AS amount_total
FROM cmi GROUP BY 1, 2
"""
