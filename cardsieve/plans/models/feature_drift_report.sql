WITH dated AS (
    SELECT *, IF(CAST(ts AS DATE) > DATE '2025-01-31', CAST(date_trunc('week', ts) AS DATE), NULL) AS week_start
    FROM web_transactions
    WHERE ts IS NOT NULL
),
observed AS (
    SELECT
        week_start,
        unnest([
            'amount', 'merchant_id', 'attempts', 'login_duration', 'items_in_cart', 'loyalty_points', 'coupon_used',
            'mobile_app'
        ]) AS feature,
        unnest([
            amount, merchant_id, attempts, login_duration, items_in_cart, loyalty_points, coupon_used, mobile_app
        ]) AS number,
        CAST(NULL AS VARCHAR) AS text
    FROM dated
    UNION ALL
    SELECT
        week_start,
        unnest([
            'channel', 'currency', 'merchant_category', 'country', 'device_type', 'card_type', 'customer_segment',
            'browser', 'auth_method', 'shipping_speed'
        ]),
        NULL,
        unnest([
            channel, currency, merchant_category, country, device_type, card_type, customer_segment, browser,
            auth_method, shipping_speed
        ])
    FROM dated
),
counts AS (
    SELECT weeks.week_start, feature, number, text, number IS NOT NULL OR text IS NOT NULL AS known,
        count(*) - count(observed.week_start) AS base, count(observed.week_start) AS now
    FROM (SELECT DISTINCT week_start FROM dated WHERE week_start IS NOT NULL) AS weeks
    JOIN observed ON observed.week_start IS NULL OR observed.week_start = weeks.week_start
    GROUP BY ALL
),
gaps AS (
    SELECT *,
        abs(now / nullif(sum(now) OVER side, 0) - base / nullif(sum(base) OVER side, 0)) AS gap,
        abs(
            sum(now) OVER rising / nullif(sum(now) OVER side, 0) - sum(base) OVER rising / nullif(sum(base) OVER side, 0)
        ) AS cumulative_gap
    FROM counts
    WINDOW side AS (PARTITION BY week_start, feature, known), rising AS (side ORDER BY number)
)
SELECT
    week_start,
    feature,
    CAST(sum(IF(known, base, 0)) AS BIGINT) AS baseline_count,
    CAST(sum(IF(known, now, 0)) AS BIGINT) AS week_count,
    CAST(sum(IF(known, 0, now)) AS BIGINT) AS null_count,
    coalesce(
        max(cumulative_gap) FILTER (WHERE number IS NOT NULL), sum(gap) FILTER (WHERE text IS NOT NULL) / 2
    ) AS distance
FROM gaps
GROUP BY week_start, feature
