-- Purchase actual, target, gap and achievement for Jun..Aug 2026 with a tier on M1 achievement.
WITH masters AS (
    SELECT DISTINCT dealer_code, dealer_name FROM dealer_master
), attrs AS (
    SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area FROM invoice_lines
), f AS (
    SELECT dealer_code,
        max(CASE WHEN year = 2026 AND month = 6 THEN purchase_actual_MTD END) AS a3,
        max(CASE WHEN year = 2026 AND month = 6 THEN purchase_target_MTD END) AS t3,
        max(CASE WHEN year = 2026 AND month = 7 THEN purchase_actual_MTD END) AS a2,
        max(CASE WHEN year = 2026 AND month = 7 THEN purchase_target_MTD END) AS t2,
        max(CASE WHEN year = 2026 AND month = 8 THEN purchase_actual_MTD END) AS a1,
        max(CASE WHEN year = 2026 AND month = 8 THEN purchase_target_MTD END) AS t1
    FROM dealer_month WHERE year = 2026 AND month IN (6, 7, 8) GROUP BY dealer_code
), r AS (
    SELECT m.dealer_code, m.dealer_name, a.country, a.dealer_master_country, a.region, a.dealer_city, a.district_area,
           f.a3, f.t3, f.a2, f.t2, f.a1, f.t1
    FROM masters m LEFT JOIN attrs a USING (dealer_code) LEFT JOIN f USING (dealer_code)
), p AS (
    SELECT *,
        CASE WHEN CAST(t3 AS DOUBLE) <> 0 THEN CAST(a3 AS DOUBLE) / CAST(t3 AS DOUBLE) * 100.0 END AS q3,
        CASE WHEN CAST(t2 AS DOUBLE) <> 0 THEN CAST(a2 AS DOUBLE) / CAST(t2 AS DOUBLE) * 100.0 END AS q2,
        CASE WHEN CAST(t1 AS DOUBLE) <> 0 THEN CAST(a1 AS DOUBLE) / CAST(t1 AS DOUBLE) * 100.0 END AS q1
    FROM r
), v AS (
    SELECT *,
        sign(q3) * floor(abs(q3) * 10.0 + 0.5) / 10.0 + 0.0 AS p3,
        sign(q2) * floor(abs(q2) * 10.0 + 0.5) / 10.0 + 0.0 AS p2,
        sign(q1) * floor(abs(q1) * 10.0 + 0.5) / 10.0 + 0.0 AS p1
    FROM p
), t AS (
    SELECT *, ntile(3) OVER (PARTITION BY country ORDER BY coalesce(p1, 0.0) ASC, dealer_code ASC,
        country ASC NULLS FIRST, dealer_master_country ASC NULLS FIRST, region ASC NULLS FIRST,
        dealer_city ASC NULLS FIRST, district_area ASC NULLS FIRST, dealer_name ASC NULLS FIRST) AS tile
    FROM v
)
SELECT dealer_code, dealer_name, country, dealer_master_country, region, dealer_city, district_area,
    a3 AS M3_Actual, t3 AS M3_Target, CAST(a3 - t3 AS DECIMAL(18,2)) AS M3_Gap_EUR, p3 AS M3_AchvPct,
    a2 AS M2_Actual, t2 AS M2_Target, CAST(a2 - t2 AS DECIMAL(18,2)) AS M2_Gap_EUR, p2 AS M2_AchvPct,
    a1 AS M1_Actual, t1 AS M1_Target, CAST(a1 - t1 AS DECIMAL(18,2)) AS M1_Gap_EUR, p1 AS M1_AchvPct,
    CAST(tile AS INTEGER) AS m1_achv_tile,
    CASE tile WHEN 1 THEN 'Critical' WHEN 2 THEN 'Needs Monitoring' ELSE 'Stable' END AS M1_Achievement_Health_Tag
FROM t
WHERE region IN ('Norvania North')
