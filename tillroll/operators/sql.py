"""DuckDB SQL reference implementations of the operators, run on snapshot tables to get expected test results."""

from __future__ import annotations

EVENT_COLUMNS = "event_time, event_type, product_id, price, user_id, user_session"
ATTRIBUTES = "category_id, category_code, brand"
REPEAT_KEY = "user_id, user_session, event_type, product_id"
SCORE = "((category_id IS NOT NULL)::INT + (category_code IS NOT NULL)::INT + (brand IS NOT NULL)::INT)"

EVENTS = f"(SELECT {EVENT_COLUMNS} FROM shop_events)"
NEW_MONTHS = (
    "(FROM data_2025_mar UNION ALL FROM data_2025_apr UNION ALL FROM data_2025_may)"
)
ALL_EVENTS = f"(FROM {EVENTS} UNION ALL FROM {NEW_MONTHS})"

DAY = "make_timestamp(epoch_us(event_time))::DATE"
MONTH = f"date_trunc('month', {DAY})::DATE"
# Date spine from the minimum to the maximum "day" of a relation named "dated".
CALENDAR = "(SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM dated)"
PRICE_TOTAL = "coalesce(sum(price), 0)::DECIMAL(18, 2)"


def cleaned(events: str = "shop_events") -> str:
    return f"""(
        SELECT {EVENT_COLUMNS} FROM {events}
        QUALIFY coalesce(
            epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
                PARTITION BY {REPEAT_KEY} ORDER BY event_time NULLS LAST, price NULLS LAST
            ) > 1000000,
            true
        )
    )"""


def best(catalog: str = "product_catalog", tie_break: str = "seq") -> str:
    return f"""(
        SELECT product_id, seq, {ATTRIBUTES}, {SCORE} AS score, count(*) OVER (PARTITION BY product_id) AS records
        FROM {catalog}
        WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {SCORE} DESC, {tie_break}) = 1
    )"""


# The best record per product, treating the additions as loaded after the catalog.
GROWN_BEST = best(
    "(SELECT *, 1 AS part FROM product_catalog UNION ALL SELECT *, 2 FROM catalog_additions)",
    "part, seq",
)


def enriched(events: str, products: str = best()) -> str:
    return f"(SELECT e.*, {ATTRIBUTES} FROM {events} e LEFT JOIN {products} p ON e.product_id = p.product_id)"


ANALYSIS_READY_EVENTS = f"SELECT * FROM {enriched(cleaned())}"

BEST_PRODUCT_RECORDS = f"SELECT * EXCLUDE (records) FROM {best()}"

NUMBER_EVENTS = "SELECT row_number() OVER (ORDER BY seq) AS row_id, * FROM shop_events"

EVENT_GAPS = f"""
SELECT seq,
       lag(event_time) OVER (
           PARTITION BY {REPEAT_KEY}, event_time IS NULL ORDER BY event_time, price NULLS LAST, seq
       ) AS previous_time,
       epoch_us(event_time) - epoch_us(previous_time) AS gap_us,
       coalesce(gap_us <= 1000000, false) AS is_repeat
FROM shop_events
"""
