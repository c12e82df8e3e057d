-- The monthly decline flag of every month start from May 2024 to September 2026, and how long it has held.
WITH l AS (
    SELECT DISTINCT ON (line_id) dealer_code, region, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           CASE WHEN aftersales_category IS NULL OR trim(aftersales_category) = '' THEN 'Unknown' ELSE aftersales_category END AS category,
           coalesce(net_amount, sales_actual, 0) AS amt
    FROM invoice_lines WHERE invoice_date >= DATE '2024-01-01' AND invoice_date < DATE '2026-09-01'
), dates AS (
    SELECT CAST(d AS DATE) AS as_of FROM generate_series(TIMESTAMP '2024-05-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) t(d)
), dealers AS (
    SELECT DISTINCT as_of, dealer_code FROM dates JOIN l ON month >= as_of - INTERVAL 3 MONTH AND month < as_of
    WHERE region IN ('Norvania North')
), sums AS (
    SELECT dealer_code, category, month, sum(amt) AS amt FROM l GROUP BY ALL
), filled AS (
    SELECT as_of, d.dealer_code, c.aftersales_category AS category,
           coalesce(sum(amt) FILTER (month = as_of - INTERVAL 4 MONTH), 0) AS m4, coalesce(sum(amt) FILTER (month = as_of - INTERVAL 3 MONTH), 0) AS m3,
           coalesce(sum(amt) FILTER (month = as_of - INTERVAL 2 MONTH), 0) AS m2, coalesce(sum(amt) FILTER (month = as_of - INTERVAL 1 MONTH), 0) AS m1
    FROM dealers d CROSS JOIN categories c
    LEFT JOIN sums s ON s.dealer_code = d.dealer_code AND s.category = c.aftersales_category
    GROUP BY ALL
), steps AS (
    SELECT *, CASE WHEN m4 > 0 AND m3 < m4 THEN 1 ELSE 0 END + CASE WHEN m3 > 0 AND m2 < m3 THEN 1 ELSE 0 END
              + CASE WHEN m2 > 0 AND m1 < m2 THEN 1 ELSE 0 END AS n,
        0.0::DOUBLE + CASE WHEN m4 > 0 AND m3 < m4 THEN 100.0 * CAST(m4 - m3 AS DOUBLE) / CAST(m4 AS DOUBLE) ELSE 0.0 END
            + CASE WHEN m3 > 0 AND m2 < m3 THEN 100.0 * CAST(m3 - m2 AS DOUBLE) / CAST(m3 AS DOUBLE) ELSE 0.0 END
            + CASE WHEN m2 > 0 AND m1 < m2 THEN 100.0 * CAST(m2 - m1 AS DOUBLE) / CAST(m2 AS DOUBLE) ELSE 0.0 END AS total
    FROM filled
), run AS (  -- what a run's dates have in common: the last date before it that is not in decline or has no row
    SELECT s.*, (SELECT count(*) FROM steps b WHERE b.dealer_code = s.dealer_code AND b.category = s.category AND b.n >= 2 AND b.as_of <= s.as_of
                 AND b.as_of > coalesce((SELECT max(d.as_of) FROM dates d LEFT JOIN steps g ON g.as_of = d.as_of AND g.dealer_code = s.dealer_code AND g.category = s.category
                                         WHERE d.as_of <= s.as_of AND coalesce(g.n, 0) < 2), DATE '1900-01-01')) AS months
    FROM (SELECT * FROM steps) s
)
SELECT as_of, dealer_code, category, CAST(n AS INTEGER) AS decline_month_count,
       CASE WHEN n >= 2 THEN floor(total / n * 100.0 + 0.5) / 100.0 + 0.0 END AS avg_decline_pct,
       n >= 2 AS in_decline, CAST(months AS INTEGER) AS months_in_decline
FROM run
