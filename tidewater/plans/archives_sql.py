"""Plain SQL statements (DuckDB dialect) that state what the export listing and audit
jobs return, over the input tables registered as views under their names. The tests
compare the jobs with them."""

# Objects of configured buckets whose key starts with a dataset's export prefix for a day
# of January and February 2024.
LISTED_OBJECTS_CTE = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)
),
datasets AS (SELECT * FROM (VALUES ('members-data'), ('member-vouchers')) v(dataset)),
prefixes AS (
  SELECT dataset, day, dataset || '-export-' || strftime(day, '%d-%m-%Y') AS prefix FROM days, datasets
),
listed AS (
  SELECT e.bucket, e.object_key, p.dataset, p.day AS export_day, b.country, e.size, e.last_modified
  FROM member_exports e JOIN bucket_map b USING (bucket)
  JOIN prefixes p ON starts_with(e.object_key, p.prefix)
)
"""

LISTED_OBJECTS_SQL = LISTED_OBJECTS_CTE + """
SELECT bucket, object_key, dataset, export_day, country, size FROM listed
"""

COVERAGE_SQL = LISTED_OBJECTS_CTE + """,
per_day AS (
  SELECT b.bucket, p.dataset, p.day, count(l.object_key) AS n
  FROM bucket_map b CROSS JOIN prefixes p
  LEFT JOIN listed l ON l.bucket = b.bucket AND l.dataset = p.dataset AND l.export_day = p.day
  GROUP BY ALL
)
SELECT bucket, dataset, count(*) FILTER (WHERE n = 0) AS days_missing,
       count(*) FILTER (WHERE n = 1) AS days_single, count(*) FILTER (WHERE n > 1) AS days_multi,
       min(day) FILTER (WHERE n = 0) AS first_missing
FROM per_day GROUP BY ALL
"""

LATE_OBJECTS_SQL = LISTED_OBJECTS_CTE + """
SELECT bucket, object_key, export_day, CAST(last_modified AS TIMESTAMP) AS last_modified,
       CAST(CAST(last_modified AS DATE) - export_day AS INTEGER) AS days_late
FROM listed WHERE CAST(last_modified AS DATE) - export_day >= 2
"""

WORK_UNITS_SQL = LISTED_OBJECTS_CTE + """
SELECT 'exports' AS source, b.bucket AS unit_key, p.dataset, p.day, CAST(NULL AS INTEGER) AS position
FROM bucket_map b CROSS JOIN prefixes p
UNION ALL
SELECT 'feed', a.country, NULL, d.day, a.position FROM days d CROSS JOIN feed_accounts a
"""
