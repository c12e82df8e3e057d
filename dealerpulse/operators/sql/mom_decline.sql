-- Wide month-over-month view: 'm3, m2, m1' per listed category and the flagged list, per attribute set.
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
), figures AS (
    SELECT a.dealer_code, g.category_order, a.category,
           CAST(a.m3 AS VARCHAR) || ', ' || CAST(a.m2 AS VARCHAR) || ', ' || CAST(a.m1 AS VARCHAR) AS txt,
           CASE WHEN a.n >= 2 THEN a.category || ': '
               || CAST(CAST(sign(a.a) * floor(abs(a.a) * 100.0 + 0.5) / 100.0 + 0.0 AS DECIMAL(38,2)) AS VARCHAR) || '%'
           END AS flag
    FROM avgd a JOIN categories g ON g.aftersales_category = a.category
), wide AS (
    SELECT dealer_code,
    max(CASE WHEN category = 'Brake Systems' THEN txt END) AS Brake_Systems,
    max(CASE WHEN category = 'Filters and Fluids' THEN txt END) AS Filters_and_Fluids,
    max(CASE WHEN category = 'Lighting' THEN txt END) AS Lighting,
    max(CASE WHEN category = 'Body Panels' THEN txt END) AS Body_Panels,
    max(CASE WHEN category = 'Glass and Mirrors' THEN txt END) AS Glass_and_Mirrors,
    max(CASE WHEN category = 'Suspension' THEN txt END) AS Suspension,
    max(CASE WHEN category = 'Steering' THEN txt END) AS Steering,
    max(CASE WHEN category = 'Exhaust' THEN txt END) AS Exhaust,
    max(CASE WHEN category = 'Cooling' THEN txt END) AS Cooling,
    max(CASE WHEN category = 'Ignition' THEN txt END) AS Ignition,
    max(CASE WHEN category = 'Batteries' THEN txt END) AS Batteries,
    max(CASE WHEN category = 'Belts and Chains' THEN txt END) AS Belts_and_Chains,
    max(CASE WHEN category = 'Engine Internals' THEN txt END) AS Engine_Internals,
    max(CASE WHEN category = 'Transmission' THEN txt END) AS Transmission,
    max(CASE WHEN category = 'Clutch' THEN txt END) AS Clutch,
    max(CASE WHEN category = 'Fuel Systems' THEN txt END) AS Fuel_Systems,
    max(CASE WHEN category = 'Sensors' THEN txt END) AS Sensors,
    max(CASE WHEN category = 'Wiring' THEN txt END) AS Wiring,
    max(CASE WHEN category = 'Climate Control' THEN txt END) AS Climate_Control,
    max(CASE WHEN category = 'Seats and Trim' THEN txt END) AS Seats_and_Trim,
    max(CASE WHEN category = 'Infotainment' THEN txt END) AS Infotainment,
    max(CASE WHEN category = 'Roof Systems' THEN txt END) AS Roof_Systems,
    max(CASE WHEN category = 'Towing (Accessories)' THEN txt END) AS Towing_Accessories,
    max(CASE WHEN category = 'Care Products (Accessories)' THEN txt END) AS Care_Products_Accessories,
    max(CASE WHEN category = 'Heritage Parts' THEN txt END) AS Heritage_Parts,
    max(CASE WHEN category = 'Tools and Workshop' THEN txt END) AS Tools_and_Workshop,
    max(CASE WHEN category = 'Unknown' THEN txt END) AS Unknown,
    coalesce(string_agg(flag, ', ' ORDER BY category_order), 'None') AS Categories_With_Decline_Pct
    FROM figures GROUP BY dealer_code
), attrs AS (
    SELECT DISTINCT l.dealer_code, l.country, l.dealer_master_country, l.region, l.dealer_city, l.district_area
    FROM invoice_lines l
    WHERE l.invoice_date >= DATE '2026-06-01' AND l.invoice_date < DATE '2026-09-01' AND l.region IN ('Norvania North')
)
SELECT t.dealer_code, t.country, t.dealer_master_country, t.region, t.dealer_city, t.district_area,
w.Brake_Systems, w.Filters_and_Fluids, w.Lighting, w.Body_Panels, w.Glass_and_Mirrors, w.Suspension, w.Steering, w.Exhaust, w.Cooling, w.Ignition, w.Batteries, w.Belts_and_Chains, w.Engine_Internals, w.Transmission, w.Clutch, w.Fuel_Systems, w.Sensors, w.Wiring, w.Climate_Control, w.Seats_and_Trim, w.Infotainment, w.Roof_Systems, w.Towing_Accessories, w.Care_Products_Accessories, w.Heritage_Parts, w.Tools_and_Workshop, w.Unknown,
    w.Categories_With_Decline_Pct
FROM attrs t JOIN wide w USING (dealer_code)
