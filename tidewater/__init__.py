"""tidewater: Spark jobs that turn dated source exports into clean, de-duplicated tables.

Sources covered: ZIP archives of CSV exports in per-country buckets, pipe-delimited
point-of-sale drop files that mix several record types, a paged inventory feed replayed
from its HTTP response log, and a relational warehouse (catalog, SQL, insert-ignore loads).
Every job is a plain DataFrame plan; Python runs on executors only where Spark has no
built-in reader (unzipping) or where a per-slice link walk is needed.
"""

from tidewater.session import configure, work_root

__all__ = ["configure", "work_root"]
