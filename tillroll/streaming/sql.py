"""DuckDB reference queries over snapshot tables, used in tests to verify each streaming job's final output."""

from tillroll.operators.sql import EVENT_COLUMNS, PRICE_TOTAL, best, cleaned, enriched
from tillroll.sources.sql import FILE_STEM, MONTHLY_FILE_PREDICATE, PARSED_LINES

_ON_TIME_EVENTS = """(
    FROM shop_events
    QUALIFY event_time IS NULL OR max(epoch_us(event_time)) OVER (ORDER BY seq) - epoch_us(event_time) <= 86400000000
)"""

STREAM_LOAD_EVENTS = f"""
SELECT seq, {FILE_STEM} AS source_table, {EVENT_COLUMNS} FROM {PARSED_LINES} WHERE is_valid AND {MONTHLY_FILE_PREDICATE}
"""

STREAM_REMOVE_REPEATS = f"SELECT * FROM {cleaned()}"

STREAM_ENRICH_EVENTS = f"SELECT * FROM {enriched('shop_events')}"

STREAM_WAREHOUSE = f"SELECT * FROM {enriched(cleaned(_ON_TIME_EVENTS))}"

STREAM_BEST_PRODUCTS = (
    f"SELECT * EXCLUDE (records), records AS records_seen FROM {best()}"
)

STREAM_SLIDING_ACTIVITY = f"""
SELECT make_timestamptz(quarter * 900000000) AS window_start, make_timestamptz((quarter + 4) * 900000000) AS window_end,
       event_type, count(*) AS events, {PRICE_TOTAL} AS price_total
FROM (
    SELECT *, floor(epoch_us(event_time) / 900000000)::BIGINT - unnest([0, 1, 2, 3]) AS quarter
    FROM shop_events WHERE event_time IS NOT NULL
)
GROUP BY quarter, event_type
"""

STREAM_USER_VISITS = """
WITH paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
       coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM paused
)
GROUP BY user_id, visit
"""

STREAM_CART_CONVERSIONS = """
SELECT DISTINCT user_id, product_id, c.event_time AS cart_time, p.event_time AS purchase_time,
       epoch_us(p.event_time) - epoch_us(c.event_time) AS wait_us
FROM shop_events c JOIN shop_events p USING (user_id, product_id)
WHERE c.event_type = 'cart' AND p.event_type = 'purchase' AND wait_us BETWEEN 0 AND 3600000000
"""
