-- Risk level per flagged declining category with dealer-level alerts.
WITH long AS (
-- Per in-scope dealer and listed category: sales in M4..M1 (May..Aug 2026) and the decline rule.
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, region, invoice_date, aftersales_category,
           coalesce(net_amount, sales_actual, 0) AS amt
    FROM invoice_lines
    WHERE invoice_date >= DATE '2026-05-01' AND invoice_date < DATE '2026-09-01'
), lm AS (
    SELECT *, CASE WHEN aftersales_category IS NULL OR trim(aftersales_category) = '' THEN 'Unknown'
                   ELSE aftersales_category END AS category,
           CASE WHEN invoice_date >= DATE '2026-08-01' THEN 1 WHEN invoice_date >= DATE '2026-07-01' THEN 2
                WHEN invoice_date >= DATE '2026-06-01' THEN 3 ELSE 4 END AS mi
    FROM l
), dealers AS (
    SELECT DISTINCT dealer_code FROM lm WHERE mi <= 3 AND region IN ('Norvania North')
), sums AS (
    SELECT dealer_code, category,
           sum(CASE WHEN mi = 4 THEN amt END) AS m4, sum(CASE WHEN mi = 3 THEN amt END) AS m3,
           sum(CASE WHEN mi = 2 THEN amt END) AS m2, sum(CASE WHEN mi = 1 THEN amt END) AS m1
    FROM lm GROUP BY dealer_code, category
), grid AS (
    SELECT d.dealer_code, c.aftersales_category AS category,
           CAST(coalesce(s.m4, 0) AS DECIMAL(18,2)) AS m4, CAST(coalesce(s.m3, 0) AS DECIMAL(18,2)) AS m3,
           CAST(coalesce(s.m2, 0) AS DECIMAL(18,2)) AS m2, CAST(coalesce(s.m1, 0) AS DECIMAL(18,2)) AS m1
    FROM dealers d CROSS JOIN categories c
    LEFT JOIN sums s ON s.dealer_code = d.dealer_code AND s.category = c.aftersales_category
), steps AS (
    SELECT *,
        CASE WHEN m4 > 0 AND m3 < m4 THEN 1 ELSE 0 END AS d1,
        CASE WHEN m3 > 0 AND m2 < m3 THEN 1 ELSE 0 END AS d2,
        CASE WHEN m2 > 0 AND m1 < m2 THEN 1 ELSE 0 END AS d3,
        CASE WHEN m4 > 0 AND m3 < m4 THEN 100.0 * CAST(m4 - m3 AS DOUBLE) / CAST(m4 AS DOUBLE) ELSE 0.0 END AS s1,
        CASE WHEN m3 > 0 AND m2 < m3 THEN 100.0 * CAST(m3 - m2 AS DOUBLE) / CAST(m3 AS DOUBLE) ELSE 0.0 END AS s2,
        CASE WHEN m2 > 0 AND m1 < m2 THEN 100.0 * CAST(m2 - m1 AS DOUBLE) / CAST(m2 AS DOUBLE) ELSE 0.0 END AS s3
    FROM grid
), avgd AS (
    SELECT *, d1 + d2 + d3 AS n, (0.0 + s1 + s2 + s3) / CAST(d1 + d2 + d3 AS DOUBLE) AS a FROM steps
)
SELECT dealer_code, category, m4, m3, m2, m1, CAST(n AS INTEGER) AS decline_month_count,
       CASE WHEN n >= 2 THEN sign(a) * floor(abs(a) * 100.0 + 0.5) / 100.0 + 0.0 END AS avg_decline_pct
FROM avgd
)
SELECT dealer_code, category, avg_decline_pct,
       CASE WHEN avg_decline_pct > 25 THEN 'high' WHEN avg_decline_pct >= 10 THEN 'moderate'
            WHEN avg_decline_pct < 10 THEN 'low' END AS risk_level,
       CAST(count(*) OVER (PARTITION BY dealer_code) AS BIGINT) AS flagged_categories,
       count(*) OVER (PARTITION BY dealer_code) > 3 AS many_categories,
       bool_or(coalesce(avg_decline_pct > 30, false)) OVER (PARTITION BY dealer_code) AS severe_category
FROM long WHERE decline_month_count >= 2
