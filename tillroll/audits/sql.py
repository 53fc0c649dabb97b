"""Reference DuckDB SQL for the audits, run on snapshot tables to produce expected results in tests."""

from tillroll.operators.sql import (
    ALL_EVENTS,
    ATTRIBUTES,
    CALENDAR,
    DAY,
    EVENT_COLUMNS,
    EVENT_GAPS,
    EVENTS,
    GROWN_BEST,
    MONTH,
    PRICE_TOTAL,
    REPEAT_KEY,
    SCORE,
    best,
)
from tillroll.sources.snapshot import CATALOG_DELIVERIES, PENDING_TABLES
from tillroll.sources.sql import (
    LOADABLE_FILE_PREDICATE,
    PARSED_LINES,
    build_catalog_faults_sql,
)

_WITH_GAPS = f"(FROM shop_events JOIN ({EVENT_GAPS}) USING (seq))"

_WITH_BURSTS = f"""(
    SELECT *, count(*) FILTER (NOT is_repeat) OVER (
        PARTITION BY {REPEAT_KEY} ORDER BY event_time, price NULLS LAST, seq
    ) AS burst
    FROM {_WITH_GAPS}
    WHERE event_time IS NOT NULL
)"""

VALIDATE_EVENT_FILES = f"""
SELECT file_name, count(seq) AS data_lines, count(*) FILTER (NOT is_valid) AS invalid_lines,
       min(line) FILTER (NOT is_valid) AS first_invalid_line,
       CASE WHEN NOT {LOADABLE_FILE_PREDICATE} THEN 'skipped'
            WHEN invalid_lines > 0 THEN 'rejected' ELSE 'accepted' END AS verdict
FROM event_files
LEFT JOIN (SELECT *, 1 + row_number() OVER (PARTITION BY file_name ORDER BY seq) AS line FROM {PARSED_LINES})
    USING (file_name)
GROUP BY file_name
"""

EVENT_LINE_FAULTS = (
    f"SELECT seq, file_name, unnest(faults, recursive := true) FROM {PARSED_LINES}"
)

CATALOG_LINE_FAULTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM {build_catalog_faults_sql(table)}"
    for table in CATALOG_DELIVERIES
)

NORMALIZE_SESSION_IDS = f"""
SELECT user_session, count(*) AS line_count, count(DISTINCT t6) AS spellings,
       count(*) FILTER (t6 <> user_session) AS respelled_lines
FROM {PARSED_LINES}
WHERE user_session IS NOT NULL
GROUP BY user_session
"""

MONTHLY_TABLE_AUDIT = " UNION ALL ".join(rf"""
    SELECT '{table}' AS table_name, '{table}' LIKE 'data\_202_\____' ESCAPE '\' AS picked_up,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS surplus_copies,
           (SELECT count(*) FROM {table} WHERE event_time IS NULL) AS untimed_rows,
           main_month,
           (SELECT count(*) FROM {table} WHERE {MONTH} <> main_month) AS stray_rows
    FROM (
        SELECT (
            SELECT {MONTH} FROM {table} WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ) AS main_month
    )
    """ for table in PENDING_TABLES)

REDELIVERED_ROWS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(held) AS already_held,
           count(held) / nullif(count(*), 0) AS held_share
    FROM {table}
    LEFT JOIN (SELECT DISTINCT row({EVENT_COLUMNS}) AS held FROM {EVENTS})
        ON row({EVENT_COLUMNS}) IS NOT DISTINCT FROM held
    """ for table in PENDING_TABLES)

EVENT_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, coalesce(max(alike), 0) AS top_count,
           count(*) FILTER (alike = 1) AS single_count
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS alike FROM shop_events)
    """ for name in EVENT_COLUMNS.split(", "))

LATE_EVENT_AUDIT = f"""
SELECT {DAY} AS event_date, count(*) AS events,
       count(*) FILTER (lateness > 60000000) AS late_over_minute,
       count(*) FILTER (lateness > 3600000000) AS late_over_hour,
       count(*) FILTER (lateness > 86400000000) AS late_over_day,
       max(lateness) AS max_lateness_us
FROM (
    SELECT event_time, max(epoch_us(event_time)) OVER (ORDER BY seq) - epoch_us(event_time) AS lateness
    FROM shop_events WHERE event_time IS NOT NULL
)
GROUP BY 1
"""

_WITH_BASELINE = """(
    SELECT event_date, events, min(usual) AS least, max(usual) AS most
    FROM (
        SELECT d.event_date, d.events, median(n.events) AS usual
        FROM {days} d JOIN {neighbours} n ON abs(n.event_date - d.event_date) IN (7, 14, 21)
        GROUP BY d.event_date, d.events, n.event_date < d.event_date HAVING count(*) >= 2
    )
    GROUP BY ALL
)"""

UNUSUAL_EVENT_VOLUMES = f"""
WITH counted AS (SELECT {DAY} AS event_date, count(*) AS events FROM {ALL_EVENTS} GROUP BY 1),
dated AS (
    SELECT event_date AS day FROM {_WITH_BASELINE.format(days="counted", neighbours="counted")} WHERE 1.5 * events >= least
),
filled AS (SELECT event_date, coalesce(events, 0) AS events FROM {CALENDAR} FULL JOIN counted USING (event_date)),
running AS (FROM counted SEMI JOIN {CALENDAR} USING (event_date))
SELECT event_date, events, if(events < least, least, most) AS usual_events, if(events < least, 'low', 'high') AS verdict
FROM {_WITH_BASELINE.format(days="filled", neighbours="running")}
WHERE 1.5 * events < least OR events > 1.5 * most
"""

PRICE_OUTLIERS = """
WITH usual AS (
    SELECT product_id, price AS usual_price FROM shop_events WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price)
        = (count(*) OVER (PARTITION BY product_id) + 1) // 2
)
SELECT seq, product_id, price, usual_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN price > 3 * usual_price THEN 'high'
            WHEN usual_price > 3 * price THEN 'low' END AS reason
FROM shop_events LEFT JOIN usual USING (product_id)
WHERE product_id IS NOT NULL AND reason IS NOT NULL
"""

WAREHOUSE_RECONCILIATION = f"""
SELECT {MONTH} AS event_month, count(*) AS raw_rows,
       count(*) FILTER (is_repeat) AS dropped_rows,
       count(*) FILTER (NOT is_repeat) AS kept_rows,
       count(score) FILTER (NOT is_repeat) AS matched_rows,
       count(category_code) FILTER (NOT is_repeat) AS categorized_rows,
       count(brand) FILTER (NOT is_repeat) AS branded_rows,
       {PRICE_TOTAL} AS raw_total,
       coalesce(sum(price) FILTER (NOT is_repeat), 0)::DECIMAL(18, 2) AS kept_total
FROM {_WITH_GAPS} LEFT JOIN {best()} USING (product_id)
GROUP BY 1
"""

DROPPED_EVENT_AUDIT = f"""
SELECT seq, first(seq) OVER same_burst AS kept_seq,
       epoch_us(event_time) - first(epoch_us(event_time)) OVER same_burst AS delay_us,
       price IS DISTINCT FROM first(price) OVER same_burst AS price_differs
FROM {_WITH_BURSTS}
WINDOW same_burst AS (PARTITION BY {REPEAT_KEY}, burst ORDER BY event_time, price NULLS LAST, seq)
QUALIFY seq <> kept_seq
"""

EVENT_BURSTS = f"""
SELECT {REPEAT_KEY}, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS row_count,
       count(DISTINCT price) AS distinct_prices, string_agg(seq::VARCHAR, ',' ORDER BY seq) AS member_seqs
FROM {_WITH_BURSTS}
GROUP BY {REPEAT_KEY}, burst
HAVING count(*) > 1
"""

REPEAT_GAP_SENSITIVITY = f"""
SELECT event_type, gap_ms, count(*) FILTER (gap_us <= gap_ms * 1000) AS dropped_rows,
       count(*) - dropped_rows AS kept_rows
FROM (SELECT *, unnest([0, 500, 1000, 2000, 5000, 60000]) AS gap_ms FROM {_WITH_GAPS})
GROUP BY event_type, gap_ms
"""

CATALOG_COMPLETENESS = f"""
SELECT category_id IS NOT NULL AS has_category_id, category_code IS NOT NULL AS has_category_code,
       brand IS NOT NULL AS has_brand, {SCORE} AS score, count(*) AS records,
       count(*) FILTER (product_id IS NULL) AS keyless_records,
       count(*) FILTER (seq IN (SELECT seq FROM {best()})) AS best_records
FROM product_catalog
GROUP BY 1, 2, 3, 4
"""

CATALOG_RECORD_TRAIL = f"""
SELECT *, max(seq) FILTER (takes_lead) OVER (PARTITION BY product_id ORDER BY seq) AS leader_seq
FROM (
    SELECT seq, product_id, {SCORE} AS score, lead(seq) OVER earlier AS next_seq,
           coalesce(score > max({SCORE}) OVER earlier, true) AS takes_lead
    FROM product_catalog
    WHERE product_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""

CATALOG_CONFLICTS = " UNION ALL ".join(f"""
    SELECT product_id, '{name}' AS attribute, distinct_values, {name}::VARCHAR AS chosen_value,
           if({name} IS NULL, 'lost', 'conflict') AS problem
    FROM {best()}
    JOIN (SELECT product_id, count(DISTINCT {name}) AS distinct_values FROM product_catalog GROUP BY 1)
        USING (product_id)
    WHERE distinct_values > ({name} IS NOT NULL)::INT
    """ for name in ATTRIBUTES.split(", "))

UNKNOWN_PRODUCTS = """
SELECT product_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM shop_events ANTI JOIN product_catalog USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
"""

IDLE_PRODUCTS = f"SELECT product_id, {ATTRIBUTES}, records FROM {best()} ANTI JOIN {ALL_EVENTS} USING (product_id)"

JOIN_FANOUT_CHECK = """
SELECT product_id, count(*) AS event_rows, catalog_rows, count(*) * (catalog_rows - 1) AS surplus_rows,
       (coalesce(sum(price), 0) * (catalog_rows - 1))::DECIMAL(38, 2) AS surplus_total
FROM shop_events JOIN (SELECT product_id, count(*) AS catalog_rows FROM product_catalog GROUP BY 1) USING (product_id)
WHERE catalog_rows > 1
GROUP BY product_id, catalog_rows
"""

CATALOG_CHANGE_IMPACT = " UNION ALL ".join(f"""
    SELECT product_id, '{name}' AS attribute, was.{name}::VARCHAR AS old_value, grown.{name}::VARCHAR AS new_value,
           CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'emptied' ELSE 'altered' END AS change,
           count(e.seq) AS events
    FROM {GROWN_BEST} grown LEFT JOIN {best()} was USING (product_id) LEFT JOIN shop_events e USING (product_id)
    WHERE old_value IS DISTINCT FROM new_value
    GROUP BY ALL
    """ for name in ATTRIBUTES.split(", "))
