-- Distinct customers in Aug 2026 against Aug 2025 per dealer, on every attribute set ever seen.
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, invoice_date, customer_code
    FROM invoice_lines
    WHERE (invoice_date >= DATE '2026-08-01' AND invoice_date < DATE '2026-09-01')
       OR (invoice_date >= DATE '2025-08-01' AND invoice_date < DATE '2025-09-01')
), c AS (
    SELECT dealer_code,
           count(DISTINCT CASE WHEN invoice_date >= DATE '2026-08-01' THEN customer_code END) AS cy,
           count(DISTINCT CASE WHEN invoice_date < DATE '2026-08-01' THEN customer_code END) AS ly
    FROM l GROUP BY dealer_code
), attrs AS (
    SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area FROM invoice_lines
), r AS (
    SELECT a.*, CAST(coalesce(c.cy, 0) AS BIGINT) AS cy, CAST(coalesce(c.ly, 0) AS BIGINT) AS ly
    FROM attrs a LEFT JOIN c USING (dealer_code)
), g AS (
    SELECT *, CASE WHEN ly > 0 THEN 100.0 * CAST(cy - ly AS DOUBLE) / CAST(ly AS DOUBLE) END AS raw FROM r
), p AS (
    SELECT *, sign(raw) * floor(abs(raw) * 100.0 + 0.5) / 100.0 + 0.0 AS growth FROM g
), t AS (
    SELECT *, ntile(3) OVER (PARTITION BY country ORDER BY coalesce(growth, -999999.0) ASC, dealer_code ASC,
        country ASC NULLS FIRST, dealer_master_country ASC NULLS FIRST, region ASC NULLS FIRST,
        dealer_city ASC NULLS FIRST, district_area ASC NULLS FIRST) AS tile
    FROM p
)
SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
       cy AS current_month_customer_count, ly AS last_year_same_month_customer_count,
       growth AS growth_degrowth_pct,
       CASE tile WHEN 1 THEN 'Critical' WHEN 2 THEN 'Needs Monitoring' ELSE 'Stable' END AS customer_growth_health_tag
FROM t
WHERE region IN ('Norvania North')
