-- Sales actual, target, gap and achievement for Jun..Aug 2026 per in-scope master dealer and line attribute set.
WITH masters AS (
    SELECT DISTINCT dealer_code, dealer_name FROM dealer_master WHERE region IN ('Norvania North')
), attrs AS (
    SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area FROM invoice_lines
), f AS (
    SELECT dealer_code,
        max(CASE WHEN year = 2026 AND month = 6 THEN sales_actual_MTD END) AS a3,
        max(CASE WHEN year = 2026 AND month = 6 THEN sales_target_MTD END) AS t3,
        max(CASE WHEN year = 2026 AND month = 7 THEN sales_actual_MTD END) AS a2,
        max(CASE WHEN year = 2026 AND month = 7 THEN sales_target_MTD END) AS t2,
        max(CASE WHEN year = 2026 AND month = 8 THEN sales_actual_MTD END) AS a1,
        max(CASE WHEN year = 2026 AND month = 8 THEN sales_target_MTD END) AS t1
    FROM dealer_month WHERE year = 2026 AND month IN (6, 7, 8) GROUP BY dealer_code
), r AS (
    SELECT m.dealer_code, m.dealer_name, a.country, a.dealer_master_country, a.region, a.dealer_city, a.district_area,
           f.a3, f.t3, f.a2, f.t2, f.a1, f.t1
    FROM masters m LEFT JOIN attrs a USING (dealer_code) LEFT JOIN f USING (dealer_code)
), p AS (
    SELECT *,
        CASE WHEN CAST(t3 AS DOUBLE) <> 0 THEN CAST(a3 AS DOUBLE) / CAST(t3 AS DOUBLE) * 100.0 END AS p3,
        CASE WHEN CAST(t2 AS DOUBLE) <> 0 THEN CAST(a2 AS DOUBLE) / CAST(t2 AS DOUBLE) * 100.0 END AS p2,
        CASE WHEN CAST(t1 AS DOUBLE) <> 0 THEN CAST(a1 AS DOUBLE) / CAST(t1 AS DOUBLE) * 100.0 END AS p1
    FROM r
)
SELECT dealer_code, dealer_name, country, dealer_master_country, region, dealer_city, district_area,
    a3 AS M3_Actual, t3 AS M3_Target, CAST(a3 - t3 AS DECIMAL(18,2)) AS M3_Gap_EUR,
    sign(p3) * floor(abs(p3) * 10.0 + 0.5) / 10.0 + 0.0 AS M3_AchvPct,
    a2 AS M2_Actual, t2 AS M2_Target, CAST(a2 - t2 AS DECIMAL(18,2)) AS M2_Gap_EUR,
    sign(p2) * floor(abs(p2) * 10.0 + 0.5) / 10.0 + 0.0 AS M2_AchvPct,
    a1 AS M1_Actual, t1 AS M1_Target, CAST(a1 - t1 AS DECIMAL(18,2)) AS M1_Gap_EUR,
    sign(p1) * floor(abs(p1) * 10.0 + 0.5) / 10.0 + 0.0 AS M1_AchvPct
FROM p
