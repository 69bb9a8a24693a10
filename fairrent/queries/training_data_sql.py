"""DuckDB reference SQL for the ``training_data`` queries."""

from fairrent.queries.ingest_sql import READ_LISTINGS_CSV
from fairrent.queries.shared_sql import (
    ACCUMULATED,
    ALL_ROWS,
    BASE_COLUMNS_SQL,
    BASE_SET,
    BATCHES,
    LATEST_FIRST,
    LISTING_COLUMNS_SQL,
)

ACCUMULATE = f"SELECT {LISTING_COLUMNS_SQL}, batch_date, ingest_seq FROM {ACCUMULATED}"

RESET_TRAINING_SET = f"""
SELECT (SELECT count(*) FROM {ACCUMULATED}) AS rows_before, count(*) AS rows_after,
       count(DISTINCT [id]) AS ids_after, avg(price) AS avg_price_after
FROM {BASE_SET}
"""

EXPIRE_TRAINING_ROWS = f"""
WITH judged AS (
    SELECT *, coalesce(batch_date < DATE '2025-04-01',
                       EXISTS (FROM listings l WHERE l.batch_date <= DATE '2025-04-01')) AS expired
    FROM ({ACCUMULATE}))
SELECT * EXCLUDE (expired), (SELECT count(*) FROM judged WHERE expired) AS rows_removed
FROM judged WHERE NOT expired
"""

LOAD_TRAINING_SET = f"""
SELECT {BASE_COLUMNS_SQL}, row_no, 'local_base' AS data_source FROM {BASE_SET}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
"""

DEDUP_KEEP_LAST = f"""
SELECT {LISTING_COLUMNS_SQL}, batch_date, ingest_seq FROM {BATCHES}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1
"""

UNION_BATCHES = f"""
SELECT if(batch_date IS NULL, 'base', 'daily') AS origin, coalesce(row_no, ingest_seq) AS seq_no,
       batch_date, {LISTING_COLUMNS_SQL}
FROM {ALL_ROWS}
"""

UNION_DISTINCT = f"""
SELECT DISTINCT {LISTING_COLUMNS_SQL} FROM (FROM ({READ_LISTINGS_CSV}) UNION ALL BY NAME FROM {BASE_SET})
"""

ACCUMULATION_STATS = f"""
WITH sizes AS (
    SELECT batch_date, added_rows,
           (SELECT count(DISTINCT [id]) FROM {ALL_ROWS} seen
            WHERE seen.batch_date IS NULL OR seen.batch_date <= days.batch_date) AS final_size
    FROM (SELECT batch_date, count(*) AS added_rows FROM listings GROUP BY batch_date) days
)
SELECT batch_date, added_rows,
       coalesce(lag(final_size) OVER (ORDER BY batch_date), (SELECT count(*) FROM training_base))
           + added_rows - final_size AS duplicates_removed,
       final_size
FROM sizes
"""

GROWTH_STATS = f"""
SELECT *, accumulated_size - base_size AS growth,
       100e0 * growth / nullif(base_size, 0) AS growth_percentage
FROM (SELECT (SELECT count(*) FROM training_base) AS base_size, count(*) AS accumulated_size
      FROM {ACCUMULATED})
"""

UPSERT_CHANGE_LOG = f"""
WITH versions AS (
    SELECT *, struct_pack({BASE_COLUMNS_SQL}) AS listing FROM {ALL_ROWS}
    QUALIFY row_number() OVER (PARTITION BY id, batch_date
                               ORDER BY ingest_seq DESC, row_no DESC) = 1
), pairs AS (
    SELECT *, lag(listing) OVER (PARTITION BY id ORDER BY batch_date NULLS FIRST) AS earlier
    FROM versions
)
SELECT id, batch_date, if(earlier IS NULL, 'insert', 'update') AS change_type, ingest_seq,
       earlier.price AS old_price, price AS new_price
FROM pairs WHERE batch_date IS NOT NULL AND listing IS DISTINCT FROM earlier
"""

WEEKLY_TRAINING_SETS = f"""
WITH sundays AS (
    SELECT DISTINCT batch_date + (7 - dayofweek(batch_date))::INT AS training_date FROM listings
), members AS (
    FROM sundays JOIN {ALL_ROWS} ON batch_date IS NULL OR batch_date < training_date
    QUALIFY row_number() OVER (PARTITION BY training_date, id
                               ORDER BY {LATEST_FIRST}, row_no DESC) = 1
)
SELECT training_date, count(*) AS training_rows, count(row_no) AS base_rows,
       count(price) AS priced_rows, avg(price) AS avg_price
FROM members GROUP BY training_date
"""
