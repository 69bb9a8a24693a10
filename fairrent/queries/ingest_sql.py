"""DuckDB SQL equivalents of the ``ingest`` queries."""

from fairrent.queries.shared_sql import (
    BATCHES,
    NEWEST_BATCH,
    feed_columns,
    finite_or_null,
)
from fairrent.schema import FEED_FIELD_NAMES, NUMERIC_COLUMNS

_PAGES = """(
    SELECT *, CASE WHEN len(list_filter(entries, lambda entry:
                           json_type(entry) IS DISTINCT FROM 'OBJECT')) = 0
                   THEN len(entries) END AS size
    FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
                         THEN json_extract(try_cast(body AS JSON), '$[*]') END AS entries
          FROM (SELECT DISTINCT pull_id, page_no, batch_date, body FROM listing_pages)))"""

AUDIT_PULLS = f"""
WITH pages AS {_PAGES}, slots AS (
    SELECT pull_id, unnest(range(count(*) + 1))::INT AS page_no FROM pages GROUP BY pull_id
), stops AS (
    SELECT pull_id, page_no AS stop_page,
           CASE WHEN batch_date IS NULL THEN 'absent_page' WHEN size IS NULL THEN 'bad_page'
                ELSE 'ok' END AS outcome
    FROM slots LEFT JOIN pages USING (pull_id, page_no)
    WHERE size IS DISTINCT FROM 500
    QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY page_no) = 1
)
SELECT pull_id, min(batch_date) AS batch_date, outcome, stop_page,
       sum(if(outcome = 'ok' AND page_no BETWEEN 0 AND stop_page, size, 0))::BIGINT
           AS listing_count,
       count(*) AS pages_landed, count(*) FILTER (page_no > stop_page) AS pages_ignored
FROM pages JOIN stops USING (pull_id) GROUP BY pull_id, outcome, stop_page
"""

FEED_NUMBER = finite_or_null(r"""try_cast(CASE
    WHEN json_type(entry -> '@') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      OR regexp_full_match(entry ->> '@', '[+-]?(\d+\.?\d*|\.\d+)')
    THEN entry ->> '@' END AS DOUBLE)""")

ENTRIES = f"""(
    SELECT pull_id, page_no, pages.batch_date,
           unnest(range(size))::INT AS pos, unnest(entries) AS entry
    FROM {_PAGES} pages JOIN ({AUDIT_PULLS}) USING (pull_id)
    WHERE outcome = 'ok' AND page_no BETWEEN 0 AND stop_page)"""

INGEST_PAGES = f"""
SELECT pull_id, page_no, pos, batch_date, {feed_columns("entry ->> '@'", FEED_NUMBER)}
FROM {ENTRIES}
"""

DROP_COLUMNS = f"""
SELECT pull_id, page_no, pos, field, entry ->> field AS value
FROM (SELECT *, unnest(json_keys(entry)) AS field FROM {ENTRIES})
WHERE field NOT IN {("history", *FEED_FIELD_NAMES.values())}
"""

FEED_FIELD_PROFILE = f"""
WITH objects AS MATERIALIZED {ENTRIES}, cells AS (
    SELECT batch_date, field, json_type(entry -> field) AS type,
           {FEED_NUMBER.replace("'@'", "field")} AS number
    FROM objects, (SELECT DISTINCT unnest(json_keys(entry)) AS field FROM objects)
    WHERE field <> 'history'
)
SELECT batch_date, field, field IN {tuple(FEED_FIELD_NAMES.values())} AS declared,
       count(*) FILTER (type IS NULL) AS absent_count,
       count(*) FILTER (type = 'NULL') AS null_count,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
       count(*) FILTER (type = 'VARCHAR') AS text_count,
       count(*) FILTER (type = 'BOOLEAN') AS boolean_count,
       count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested_count,
       count(*) FILTER (field IN {tuple(FEED_FIELD_NAMES[name] for name in NUMERIC_COLUMNS)}
                        AND type <> 'NULL' AND number IS NULL) AS lost_count
FROM cells GROUP BY batch_date, field
"""

_CSV_TEXT = "max(content) FILTER (heading = '@')"

# A character is inside a quoted field if the running count of quote characters is odd.
READ_LISTINGS_CSV = f"""
WITH characters AS (
    SELECT *, count(*) FILTER (c = '"') OVER in_order % 2 = 1 AS quoted,
           lead(c) OVER in_order AS next_c
    FROM (SELECT file_id, unnest(range(length(csv_text))) AS place,
                 unnest(string_split(csv_text, '')) AS c FROM csv_loads)
    WINDOW in_order AS (PARTITION BY file_id ORDER BY place)
), lines AS (
    SELECT *, count(*) FILTER (c = chr(10) AND NOT quoted)
                  OVER (PARTITION BY file_id ORDER BY place) AS line_no
    FROM characters QUALIFY quoted OR NOT (c = chr(10) OR c || coalesce(next_c, '') = E'\\r\\n')
), placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           count(*) FILTER (c = ',' AND NOT quoted)
               OVER (PARTITION BY file_id, line_no ORDER BY place) AS field_no
    FROM lines
), fields AS (
    SELECT file_id, record_no, field_no,
           string_agg(c, '' ORDER BY place) FILTER (quoted OR c <> ',') AS raw,
           nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS content
    FROM placed GROUP BY file_id, record_no, field_no
)
SELECT file_id, record_no,
       {feed_columns(_CSV_TEXT, finite_or_null(f"try_cast({_CSV_TEXT} AS DOUBLE)"))}
FROM fields
JOIN (SELECT file_id, field_no, content AS heading FROM fields WHERE record_no = 0)
    USING (file_id, field_no)
WHERE record_no > 0 GROUP BY file_id, record_no
"""

LATEST_SNAPSHOT = f"SELECT * FROM {NEWEST_BATCH}"

WRITE_SNAPSHOT = f"""
SELECT batch_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       avg(price) AS avg_price, coalesce(sum(length(remarks)), 0)::BIGINT AS remarks_chars
FROM {BATCHES} GROUP BY batch_date
"""
