-- The formula's three terms share no feature, so each is a game of its own with one or two players.
WITH used AS (
    SELECT transaction_id, feature1 AS x1, feature2 AS x2, feature3 AS x3, feature4 AS x4, feature5 AS x5
    FROM case_transactions
    WHERE feature1 + feature2 + feature3 + feature4 + feature5 IS NOT NULL
),
centred AS (
    SELECT
        *,
        avg(x1) OVER () AS m1, avg(x2) OVER () AS m2, avg(x3) OVER () AS m3,
        avg(x4) OVER () AS m4, avg(x5) OVER () AS m5
    FROM used
),
explained AS (
    SELECT
        transaction_id,
        unnest(['feature1', 'feature2', 'feature3', 'feature4', 'feature5']) AS feature,
        unnest([x1, x2, x3, x4, x5]) AS feature_value,
        unnest([
            x1 - m1,
            0.1 * (x2 - m2) * (x3 + m3) / 2,
            0.1 * (x3 - m3) * (x2 + m2) / 2,
            0.2 * (greatest(x4, m5) - greatest(m4, m5) + greatest(x4, x5) - greatest(m4, x5)) / 2,
            0.2 * (greatest(m4, x5) - greatest(m4, m5) + greatest(x4, x5) - greatest(x4, m5)) / 2
        ]) AS contribution,
        x1 + 0.1 * x2 * x3 + 0.2 * greatest(x4, x5) AS score,
        m1 + 0.1 * m2 * m3 + 0.2 * greatest(m4, m5) AS base_value
    FROM centred
)
SELECT * REPLACE (IF(abs(contribution) < 1e-9, 0, contribution) AS contribution) FROM explained
