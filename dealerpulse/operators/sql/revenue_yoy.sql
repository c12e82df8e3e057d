-- M1 (Aug 2026) against Aug 2025 revenue per dealer, with a health tier within the master country.
WITH sums AS (
    SELECT dealer_code,
           coalesce(sum(CASE WHEN year = 2026 AND month = 8 THEN coalesce(sales_actual_MTD, 0) END), 0) AS cy,
           coalesce(sum(CASE WHEN year = 2025 AND month = 8 THEN coalesce(sales_actual_MTD, 0) END), 0) AS ly
    FROM dealer_month GROUP BY dealer_code
), m AS (
    SELECT dealer_code, max(dealer_name) AS dealer_name, max(country) AS country, max(region) AS region,
           max(dealer_city) AS dealer_city
    FROM dealer_master GROUP BY dealer_code
), p AS (
    SELECT s.*, m.dealer_name, m.country, m.region, m.dealer_city,
           CASE WHEN CAST(ly AS DOUBLE) <> 0 THEN 100.0 * CAST(cy - ly AS DOUBLE) / CAST(ly AS DOUBLE) END AS raw
    FROM sums s LEFT JOIN m USING (dealer_code)
), r AS (
    SELECT *, sign(raw) * floor(abs(raw) * 10.0 + 0.5) / 10.0 + 0.0 AS pct FROM p
), t AS (
    SELECT *, ntile(3) OVER (PARTITION BY country ORDER BY coalesce(pct, -999999.0) ASC, dealer_code ASC) AS tile
    FROM r
)
SELECT dealer_code, dealer_name, country, region, dealer_city, CAST(8 AS INTEGER) AS comparison_month,
       CAST(round(cy, 0) AS DECIMAL(18,0)) AS current_year_sales_eur,
       CAST(round(ly, 0) AS DECIMAL(18,0)) AS last_year_sales_eur,
       CAST(round(cy - ly, 0) AS DECIMAL(18,0)) AS sales_gap_eur,
       pct AS sales_growth_decline_pct,
       CASE WHEN cy > ly THEN 'Growth' WHEN cy < ly THEN 'Decline' ELSE 'Flat' END AS sales_performance_tag,
       CASE tile WHEN 1 THEN 'Critical' WHEN 2 THEN 'Needs Monitoring' ELSE 'Stable' END AS dealer_health_tag
FROM t
WHERE region IN ('Norvania North')
