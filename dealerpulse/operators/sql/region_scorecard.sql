-- Monthly figures per region, per country and over all dealers; ratios over dealers that have both their parts.
WITH d AS (
    SELECT dealer_code, make_date(year, month, 1) AS month, max(sales_actual_MTD) AS sa, max(sales_target_MTD) AS st, max(purchase_actual_MTD) AS pa, max(purchase_target_MTD) AS pt
    FROM dealer_month WHERE month BETWEEN 1 AND 12 AND year BETWEEN 1 AND 9999 GROUP BY dealer_code, make_date(year, month, 1)
), m AS (
    SELECT dealer_code, max(country) AS country, max(region) AS region FROM dealer_master GROUP BY dealer_code
), r AS (
    SELECT d.*, country, region, y.sa AS ly FROM d LEFT JOIN m USING (dealer_code)
    LEFT JOIN d y ON y.dealer_code = d.dealer_code AND y.month = d.month - INTERVAL 1 YEAR
), leveled AS (
    SELECT 'region' AS level, country AS c, region AS g, * FROM r
    UNION ALL SELECT 'country', country, NULL, * FROM r
    UNION ALL SELECT 'all', NULL, NULL, * FROM r
), sums AS (
    SELECT level, month, c AS country, g AS region, count(*) AS dealers, CAST(sum(sa) AS DECIMAL(18,2)) AS sales_actual, CAST(sum(pa) AS DECIMAL(18,2)) AS purchase_actual,
           100.0 * CAST(sum(sa) FILTER (st IS NOT NULL) AS DOUBLE) / CAST(nullif(sum(st) FILTER (sa IS NOT NULL), 0) AS DOUBLE) AS s,
           100.0 * CAST(sum(pa) FILTER (pt IS NOT NULL) AS DOUBLE) / CAST(nullif(sum(pt) FILTER (pa IS NOT NULL), 0) AS DOUBLE) AS p,
           CASE WHEN sum(ly) FILTER (sa IS NOT NULL) > 0
                THEN 100.0 * CAST(sum(sa - ly) AS DOUBLE) / CAST(sum(ly) FILTER (sa IS NOT NULL) AS DOUBLE) END AS y
    FROM leveled GROUP BY level, month, c, g
)
SELECT level, month, country, region, dealers, sales_actual, purchase_actual,
       sign(s) * floor(abs(s) * 10.0 + 0.5) / 10.0 + 0.0 AS sales_achievement_pct, sign(p) * floor(abs(p) * 10.0 + 0.5) / 10.0 + 0.0 AS purchase_achievement_pct,
       sign(y) * floor(abs(y) * 10.0 + 0.5) / 10.0 + 0.0 AS sales_yoy_pct
FROM sums
