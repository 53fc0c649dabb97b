"""DuckDB reference queries over a snapshot's tables, used by the tests to verify the warehouse jobs."""

from tillroll.operators.sql import (
    ALL_EVENTS,
    ATTRIBUTES,
    EVENT_COLUMNS,
    EVENTS,
    GROWN_BEST,
    MONTH,
    NEW_MONTHS,
    PRICE_TOTAL,
    best,
    cleaned,
    enriched,
)
from tillroll.sources.sql import PARSED_LINES

CONSOLIDATE_MONTHS = f"SELECT * FROM {NEW_MONTHS}"

REMOVE_REPEATED_EVENTS = f"SELECT * FROM {cleaned()}"

ENRICH_EVENTS = f"SELECT * FROM {enriched(EVENTS)}"

APPEND_MONTHS_TO_ENRICHED = (
    f"SELECT * FROM {enriched(EVENTS)} UNION ALL BY NAME SELECT * FROM {NEW_MONTHS}"
)

MONTHLY_WAREHOUSE_UPDATE = f"SELECT * FROM {enriched(cleaned(f'(FROM {cleaned()} UNION ALL FROM {NEW_MONTHS})'))}"

REFRESH_ENRICHMENT = f"SELECT * FROM {enriched(EVENTS, GROWN_BEST)}"

RESUME_WAREHOUSE_BUILD = f"SELECT * FROM {enriched(cleaned(NEW_MONTHS))}"

_RESTATED_LOG = f"""(
    FROM (FROM {EVENTS} UNION ALL FROM data_2025_mar) WHERE {MONTH} IS DISTINCT FROM DATE '2025-02-01'
    UNION ALL FROM resent_2025_feb WHERE {MONTH} = DATE '2025-02-01'
)"""

RESTATE_RESENT_MONTH = f"SELECT * FROM {enriched(cleaned(_RESTATED_LOG))}"

PURGE_CRAWLER_EVENTS = """
SELECT * FROM shop_events
WINDOW same_user AS (PARTITION BY user_id)
QUALIFY user_id IS NULL OR count(*) OVER same_user < 100 OR bool_or(event_type IN ('cart', 'purchase')) OVER same_user
"""

MERGE_LATE_EVENTS = f"""
WITH earlier AS {cleaned()}, later AS {cleaned(ALL_EVENTS)}
SELECT 'insert' AS change, * FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL
SELECT 'delete', * FROM (FROM earlier EXCEPT ALL FROM later)
"""

UPSERT_BEST_PRODUCTS = f"""
SELECT product_id, {ATTRIBUTES}, score,
       CASE WHEN old_score IS NULL THEN 'inserted' WHEN score > old_score THEN 'replaced' ELSE 'kept' END AS action
FROM {GROWN_BEST} LEFT JOIN (SELECT product_id, score AS old_score FROM {best()}) USING (product_id)
"""

REFILE_EVENTS_BY_MONTH = f"""
SELECT {MONTH} AS event_month, count(*) AS row_count, count(*) FILTER (added) AS added_rows,
       {PRICE_TOTAL} AS price_total
FROM (SELECT *, false AS added FROM {EVENTS} UNION ALL SELECT *, true FROM {NEW_MONTHS})
GROUP BY 1
"""

TABLE_WRITE_MODES = f"""
SELECT 'fail' AS mode, true AS refused, count(*) AS row_count, {PRICE_TOTAL} AS price_total FROM data_2025_mar
UNION ALL SELECT 'keep', false, count(*), {PRICE_TOTAL} FROM data_2025_mar
UNION ALL SELECT 'append', false, count(*), {PRICE_TOTAL} FROM (FROM data_2025_mar UNION ALL FROM data_2025_apr)
UNION ALL SELECT 'replace', false, count(*), {PRICE_TOTAL} FROM data_2025_apr
"""

EXPORT_ENRICHED_PAGES = f"""
SELECT page, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS row_count, count(brand) AS branded_rows,
       {PRICE_TOTAL} AS price_total
FROM (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 100000 + 1 AS page FROM {enriched("shop_events")})
GROUP BY page
"""

_QUOTED = r"""if(regexp_matches({0}, '^$|[,"\r\n]'), '"' || replace({0}, '"', '""') || '"', {0})"""

EXPORT_WAREHOUSE_CSV = f"""
SELECT concat(
    strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d %H:%M:%S.%f UTC'), ',', {_QUOTED.format("event_type")},
    ',', product_id, ',', price, ',', user_id, ',', {_QUOTED.format("user_session")},
    ',', category_id, ',', {_QUOTED.format("category_code")}, ',', {_QUOTED.format("brand")}
) AS record_text
FROM {enriched(cleaned())}
"""

DATABASE_ROUND_TRIP = "SELECT * FROM data_2025_mar"

SALVAGE_EVENT_LINES = (
    f"SELECT seq, file_name, {EVENT_COLUMNS} FROM {PARSED_LINES} WHERE is_valid"
)
