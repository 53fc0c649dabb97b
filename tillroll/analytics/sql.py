"""DuckDB reference queries over a snapshot's tables, used by the tests to validate the exact reports."""

from tillroll.operators.sql import (
    ALL_EVENTS,
    CALENDAR,
    DAY,
    MONTH,
    PRICE_TOTAL,
    best,
    cleaned,
    enriched,
)

_PURCHASES = f"(FROM {enriched(cleaned())} WHERE event_type = 'purchase')"

_FUNNEL_EVENTS = """(
    FROM shop_events
    WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)"""

_BASKETS = """(
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, user_session) AS basket, product_id FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
)"""

DAILY_REVENUE = f"""
WITH dated AS (SELECT *, {DAY} AS day FROM {_PURCHASES})
SELECT *, revenue::DOUBLE / nullif(buyers, 0) AS revenue_per_buyer,
       (sum(revenue) OVER (ORDER BY event_date ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d
FROM (
    SELECT event_date, count(day) AS purchases, count(DISTINCT user_id) AS buyers, {PRICE_TOTAL} AS revenue
    FROM {CALENDAR} LEFT JOIN dated ON day = event_date
    GROUP BY event_date
)
"""

CATEGORY_REVENUE_ROLLUP = f"""
SELECT array_to_string(segments[:depth], '.') AS category_path, depth::INT AS depth, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, {PRICE_TOTAL} AS revenue
FROM (
    SELECT *, unnest(coalesce(generate_series(1, len(segments)), [0])) AS depth
    FROM (SELECT *, string_split(nullif(category_code, ''), '.') AS segments FROM {_PURCHASES})
)
GROUP BY 1, 2
"""

BRAND_MONTHLY_SHARE = f"""
WITH brands AS (
    SELECT {MONTH} AS event_month, brand, count(*) AS purchases, {PRICE_TOTAL} AS revenue
    FROM {_PURCHASES} WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT b.*, b.revenue::DOUBLE / nullif(sum(b.revenue) OVER (PARTITION BY b.event_month), 0)::DOUBLE AS share,
       (b.revenue - p.revenue)::DECIMAL(18, 2) AS revenue_change
FROM brands b
LEFT JOIN brands p ON p.brand IS NOT DISTINCT FROM b.brand AND p.event_month + INTERVAL 1 MONTH = b.event_month
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id))::INT AS place,
       product_id, brand, purchases, revenue
FROM (
    SELECT category_id, product_id, brand, count(*) AS purchases, {PRICE_TOTAL} AS revenue
    FROM {_PURCHASES} WHERE category_id IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY place <= 5
"""

PURCHASE_PRICE_QUARTILES = f"""
SELECT {MONTH} AS event_month, count(*) AS purchases, min(price) AS min_price,
       quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
       quantile_cont(price::DOUBLE, 0.75) AS q3, max(price) AS max_price, avg(price) AS mean_price
FROM {_PURCHASES}
WHERE event_time IS NOT NULL AND price IS NOT NULL
GROUP BY 1
"""

PRICE_HISTORY = """
WITH instants AS (
    SELECT product_id, event_time, min(price) AS price FROM shop_events
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0
    GROUP BY 1, 2
), periods AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY event_time) AS island
    FROM instants
)
SELECT product_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY min(event_time)) AS valid_to,
       price, count(*) AS observations
FROM periods
GROUP BY product_id, price, island
"""

EVENT_TYPE_MIX = f"""
SELECT *, events / sum(events) OVER (PARTITION BY event_month) AS share
FROM (
    SELECT {MONTH} AS event_month, event_type, count(*) AS events, count(DISTINCT user_id) AS users
    FROM {cleaned()} GROUP BY 1, 2
)
"""

SESSION_SUMMARY = f"""
SELECT user_id, user_session, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue
FROM {cleaned()}
WHERE user_session IS NOT NULL
GROUP BY user_id, user_session
"""

BUYING_SESSION_EVENTS = """
SELECT * FROM shop_events
WHERE user_id IS NOT NULL AND user_session IS NOT NULL
QUALIFY bool_or(event_type = 'purchase') OVER (PARTITION BY user_id, user_session)
"""

EVENT_TRANSITIONS = f"""
WITH paths AS (
    SELECT ['start'] || list(event_type ORDER BY event_time, step) || ['end'] AS path
    FROM (
        SELECT *, list_position(['view', 'cart', 'remove_from_cart', 'purchase'], event_type) AS step FROM {cleaned()}
    )
    WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL AND step > 0
    GROUP BY user_id, user_session
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM (SELECT unnest(path[:-2]) AS from_type, unnest(path[2:]) AS to_type FROM paths)
GROUP BY from_type, to_type
"""

PURCHASE_FUNNEL = f"""
WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
              OVER (PARTITION BY user_id, user_session, product_id) AS view_time
    FROM {_FUNNEL_EVENTS}
), carted AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time >= view_time)
              OVER (PARTITION BY user_id, user_session, product_id) AS cart_time
    FROM viewed WHERE view_time IS NOT NULL
), journeys AS (
    SELECT product_id, min(cart_time) AS cart_time,
           bool_or(event_type = 'purchase' AND event_time >= cart_time) AS bought
    FROM carted GROUP BY user_id, user_session, product_id
)
SELECT category_id, count(*) AS viewed, count(cart_time) AS carted, count(*) FILTER (bought) AS purchased,
       count(*) FILTER (bought) / count(*) AS conversion
FROM journeys LEFT JOIN {best()} USING (product_id)
GROUP BY category_id
"""

ABANDONED_CARTS = f"""
WITH steps AS {_FUNNEL_EVENTS}, carts AS (
    SELECT user_id, user_session, product_id, event_time AS cart_time, price FROM steps WHERE event_type = 'cart'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, user_session, product_id ORDER BY event_time DESC, price NULLS LAST
    ) = 1
)
SELECT c.*, brand, EXISTS (
    FROM steps s
    WHERE s.user_id = c.user_id AND s.product_id = c.product_id AND s.user_session <> c.user_session
      AND s.event_type = 'purchase' AND s.event_time > c.cart_time
) AS bought_later
FROM carts c LEFT JOIN {best()} p ON p.product_id = c.product_id
WHERE NOT EXISTS (
    FROM steps s
    WHERE s.user_id = c.user_id AND s.product_id = c.product_id AND s.user_session = c.user_session
      AND s.event_type IN ('purchase', 'remove_from_cart') AND s.event_time >= c.cart_time
)
"""

PURCHASE_CART_MATCH = f"""
WITH steps AS (FROM {cleaned()} WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
carts AS (
    SELECT user_id, product_id, event_time AS cart_time, min(price) AS cart_price
    FROM steps WHERE event_type = 'cart' GROUP BY 1, 2, 3
)
SELECT p.user_id, p.user_session, p.product_id, p.event_time AS purchase_time, p.price AS purchase_price,
       cart_time, cart_price, (p.price - cart_price)::DECIMAL(9, 2) AS price_change
FROM (FROM steps WHERE event_type = 'purchase') p
ASOF LEFT JOIN carts c ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.event_time >= c.cart_time
"""

ROLLING_ACTIVE_USERS = f"""
WITH dated AS (
    SELECT DISTINCT user_id, {DAY} AS day, min({DAY}) OVER (PARTITION BY user_id) AS first_day
    FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM {CALENDAR} LEFT JOIN dated ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
"""

BUYER_MEASURES = f"""
SELECT user_id, (max(max({DAY})) OVER () - max({DAY}))::INT AS recency_days, count(DISTINCT event_time) AS orders,
       {PRICE_TOTAL} AS spend
FROM {_PURCHASES}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
"""

BUYER_RFM = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM ({BUYER_MEASURES})
"""

COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT user_id, {MONTH} AS month FROM {ALL_EVENTS}
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
), followed AS (
    SELECT user_id, min(month) AS cohort_month,
           unnest(generate_series(min(month), (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS later_month
    FROM active GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, later_month)::INT AS months_since, count(*) AS cohort_size,
       count(a.month) AS active_buyers, count(a.month) / count(*) AS retention
FROM followed f LEFT JOIN active a ON a.user_id = f.user_id AND a.month = f.later_month
GROUP BY 1, 2
"""

LINKED_USERS = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, user_session FROM shop_events WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM visits a JOIN visits b USING (user_session)
), reach (user_id, other) AS (
    SELECT user_id, user_id FROM visits
    UNION
    SELECT user_id, b FROM reach JOIN links ON other = a
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding, max(basket) OVER () AS total FROM {_BASKETS}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.holding AS confidence_ab, count(*) / b.holding AS confidence_ba,
       count(*) * a.total / (a.holding * b.holding) AS lift
FROM members a JOIN members b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.total
HAVING count(*) > 1
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE members AS (
    SELECT *, max(basket) OVER () AS total FROM {_BASKETS}
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, total / 2000)
), held (basket, items, total) AS (
    SELECT basket, [product_id], total FROM members
    UNION ALL
    SELECT * FROM (
        SELECT h.basket, h.items || [m.product_id] AS grown, h.total
        FROM held h JOIN members m ON m.basket = h.basket AND m.product_id > h.items[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, total / 2000)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, count(*) AS baskets,
       count(*) / total AS support
FROM held
WHERE len(items) > 1
GROUP BY items, total
"""

PRODUCT_PAGERANK = f"""
WITH RECURSIVE views AS (
    SELECT product_id,
           lag(product_id) OVER (PARTITION BY user_id, user_session ORDER BY event_time, product_id) AS source
    FROM {_FUNNEL_EVENTS} WHERE event_type = 'view'
), nodes AS (
    SELECT product_id, count(*) OVER () AS n FROM views GROUP BY product_id
), edges AS MATERIALIZED (
    SELECT source, product_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM views WHERE source <> product_id GROUP BY source, product_id
), scores (step, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, s.product_id, n, 0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges ON source = product_id
    ) / n)
    FROM scores s
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN edges ON source = product_id GROUP BY target
    ) ON target = s.product_id
    WHERE step < 20
)
SELECT product_id, score FROM scores WHERE step = 20
"""
