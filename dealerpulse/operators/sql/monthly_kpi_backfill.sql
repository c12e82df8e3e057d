-- Revenue year-over-year KPI for every month start from 2025-02-01 to 2026-09-01, tiers ranked per as_of.
WITH dates AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-02-01', DATE '2026-10-01', INTERVAL 1 MONTH) t(d)
), dealers AS (
    SELECT DISTINCT dealer_code FROM dealer_month
), sums AS (
    SELECT d.as_of, k.dealer_code,
        coalesce(sum(CASE WHEN make_date(m.year, m.month, 1) = CAST(d.as_of - INTERVAL 1 MONTH AS DATE)
                          THEN coalesce(m.sales_actual_MTD, 0) END), 0) AS cy,
        coalesce(sum(CASE WHEN make_date(m.year, m.month, 1) = CAST(d.as_of - INTERVAL 13 MONTH AS DATE)
                          THEN coalesce(m.sales_actual_MTD, 0) END), 0) AS ly
    FROM dates d CROSS JOIN dealers k
    LEFT JOIN dealer_month m ON m.dealer_code = k.dealer_code
    GROUP BY d.as_of, k.dealer_code
), mm AS (
    SELECT dealer_code, max(dealer_name) AS dealer_name, max(country) AS country, max(region) AS region,
           max(dealer_city) AS dealer_city
    FROM dealer_master GROUP BY dealer_code
), p AS (
    SELECT s.*, mm.dealer_name, mm.country, mm.region, mm.dealer_city,
           CASE WHEN CAST(ly AS DOUBLE) <> 0 THEN 100.0 * CAST(cy - ly AS DOUBLE) / CAST(ly AS DOUBLE) END AS raw
    FROM sums s LEFT JOIN mm USING (dealer_code)
), r AS (
    SELECT *, sign(raw) * floor(abs(raw) * 10.0 + 0.5) / 10.0 + 0.0 AS pct FROM p
), t AS (
    SELECT *, ntile(3) OVER (PARTITION BY as_of, country ORDER BY coalesce(pct, -999999.0) ASC, dealer_code ASC) AS tile
    FROM r
)
SELECT as_of, dealer_code, dealer_name, country, region, dealer_city,
       CAST(month(as_of - INTERVAL 1 MONTH) AS INTEGER) AS comparison_month,
       CAST(round(cy, 0) AS DECIMAL(18,0)) AS current_year_sales_eur,
       CAST(round(ly, 0) AS DECIMAL(18,0)) AS last_year_sales_eur,
       CAST(round(cy - ly, 0) AS DECIMAL(18,0)) AS sales_gap_eur,
       pct AS sales_growth_decline_pct,
       CASE WHEN cy > ly THEN 'Growth' WHEN cy < ly THEN 'Decline' ELSE 'Flat' END AS sales_performance_tag,
       CASE tile WHEN 1 THEN 'Critical' WHEN 2 THEN 'Needs Monitoring' ELSE 'Stable' END AS dealer_health_tag
FROM t WHERE region IN ('Norvania North')
