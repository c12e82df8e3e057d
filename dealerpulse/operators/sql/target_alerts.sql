-- Trend and miss flags on Jun..Aug 2026 sales achievement per sales-versus-target row.
WITH masters AS (
    SELECT DISTINCT dealer_code, dealer_name FROM dealer_master WHERE region IN ('Norvania North')
), attrs AS (
    SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area FROM invoice_lines
), f AS (
    SELECT dealer_code,
        max(CASE WHEN month = 6 THEN sales_actual_MTD END) AS a3, max(CASE WHEN month = 6 THEN sales_target_MTD END) AS t3,
        max(CASE WHEN month = 7 THEN sales_actual_MTD END) AS a2, max(CASE WHEN month = 7 THEN sales_target_MTD END) AS t2,
        max(CASE WHEN month = 8 THEN sales_actual_MTD END) AS a1, max(CASE WHEN month = 8 THEN sales_target_MTD END) AS t1
    FROM dealer_month WHERE year = 2026 AND month IN (6, 7, 8) GROUP BY dealer_code
), p AS (
    SELECT m.dealer_code, m.dealer_name, a.country, a.dealer_master_country, a.region, a.dealer_city, a.district_area,
        CASE WHEN CAST(t3 AS DOUBLE) <> 0 THEN CAST(a3 AS DOUBLE) / CAST(t3 AS DOUBLE) * 100.0 END AS q3,
        CASE WHEN CAST(t2 AS DOUBLE) <> 0 THEN CAST(a2 AS DOUBLE) / CAST(t2 AS DOUBLE) * 100.0 END AS q2,
        CASE WHEN CAST(t1 AS DOUBLE) <> 0 THEN CAST(a1 AS DOUBLE) / CAST(t1 AS DOUBLE) * 100.0 END AS q1
    FROM masters m LEFT JOIN attrs a USING (dealer_code) LEFT JOIN f USING (dealer_code)
), v AS (
    SELECT *, sign(q3) * floor(abs(q3) * 10.0 + 0.5) / 10.0 AS x3, sign(q2) * floor(abs(q2) * 10.0 + 0.5) / 10.0 AS x2,
              sign(q1) * floor(abs(q1) * 10.0 + 0.5) / 10.0 AS x1
    FROM p
)
SELECT dealer_code, dealer_name, country, dealer_master_country, region, dealer_city, district_area,
    coalesce(x1 > x2 AND x2 > x3, false) AS improving,
    coalesce(x1 < x2 AND x2 < x3, false) AS declining,
    coalesce(x1 >= 100 AND x2 >= 100 AND x3 >= 100, false) AS all_met,
    coalesce(x1 < 100 AND x2 < 100 AND x3 < 100, false) AS all_missed,
    coalesce(x1 < 100 AND x2 < 100 AND x3 < 100, false) AS high_alert,
    coalesce(x1 < 80, false) AS critical
FROM v
