-- One row per (dealer, country) with the three mix figures of every listed category as a struct.
WITH mix AS (
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, country,
           CASE WHEN aftersales_category IS NULL OR trim(aftersales_category) = '' THEN 'Unknown'
                ELSE aftersales_category END AS category,
           coalesce(net_amount, sales_actual, 0) AS amt
    FROM invoice_lines WHERE invoice_date >= DATE '2025-08-01' AND invoice_date < DATE '2026-09-01'
), s AS (
    SELECT dealer_code, country, category, sum(amt) AS amt FROM l
    WHERE category IN (SELECT aftersales_category FROM categories) GROUP BY ALL
), pairs AS (
    SELECT DISTINCT dealer_code, country FROM s
), grid AS (
    SELECT p.dealer_code, p.country, c.aftersales_category AS category, coalesce(s.amt, 0) AS amt
    FROM pairs p CROSS JOIN categories c
    LEFT JOIN s ON s.dealer_code = p.dealer_code AND s.country IS NOT DISTINCT FROM p.country
                AND s.category = c.aftersales_category
), t AS (
    SELECT *, sum(amt) OVER (PARTITION BY dealer_code, country) AS total,
           sum(amt) OVER (PARTITION BY country, category) AS c_amt,
           sum(amt) OVER (PARTITION BY country) AS c_total
    FROM grid
), r AS (
    SELECT *,
        CASE WHEN CAST(total AS DOUBLE) <> 0 THEN 100.0 * CAST(amt AS DOUBLE) / CAST(total AS DOUBLE) END AS ds,
        CASE WHEN CAST(c_total AS DOUBLE) <> 0 THEN 100.0 * CAST(c_amt AS DOUBLE) / CAST(c_total AS DOUBLE) END AS cs
    FROM t
)
SELECT dealer_code, country, category AS aftersales_category,
       sign(ds) * floor(abs(ds) * 100.0 + 0.5) / 100.0 + 0.0 AS dealer_mix_pct,
       sign(cs) * floor(abs(cs) * 100.0 + 0.5) / 100.0 + 0.0 AS country_benchmark_mix_pct,
       sign(cs - ds) * floor(abs(cs - ds) * 100.0 + 0.5) / 100.0 + 0.0 AS gap_pct
FROM r
)
SELECT dealer_code, country,
    max(CASE WHEN aftersales_category = 'Brake Systems' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS brake_systems,
    max(CASE WHEN aftersales_category = 'Filters and Fluids' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS filters_and_fluids,
    max(CASE WHEN aftersales_category = 'Lighting' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS lighting,
    max(CASE WHEN aftersales_category = 'Body Panels' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS body_panels,
    max(CASE WHEN aftersales_category = 'Glass and Mirrors' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS glass_and_mirrors,
    max(CASE WHEN aftersales_category = 'Suspension' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS suspension,
    max(CASE WHEN aftersales_category = 'Steering' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS steering,
    max(CASE WHEN aftersales_category = 'Exhaust' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS exhaust,
    max(CASE WHEN aftersales_category = 'Cooling' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS cooling,
    max(CASE WHEN aftersales_category = 'Ignition' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS ignition,
    max(CASE WHEN aftersales_category = 'Batteries' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS batteries,
    max(CASE WHEN aftersales_category = 'Belts and Chains' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS belts_and_chains,
    max(CASE WHEN aftersales_category = 'Engine Internals' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS engine_internals,
    max(CASE WHEN aftersales_category = 'Transmission' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS transmission,
    max(CASE WHEN aftersales_category = 'Clutch' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS clutch,
    max(CASE WHEN aftersales_category = 'Fuel Systems' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS fuel_systems,
    max(CASE WHEN aftersales_category = 'Sensors' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS sensors,
    max(CASE WHEN aftersales_category = 'Wiring' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS wiring,
    max(CASE WHEN aftersales_category = 'Climate Control' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS climate_control,
    max(CASE WHEN aftersales_category = 'Seats and Trim' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS seats_and_trim,
    max(CASE WHEN aftersales_category = 'Infotainment' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS infotainment,
    max(CASE WHEN aftersales_category = 'Roof Systems' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS roof_systems,
    max(CASE WHEN aftersales_category = 'Towing (Accessories)' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS towing_accessories,
    max(CASE WHEN aftersales_category = 'Care Products (Accessories)' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS care_products_accessories,
    max(CASE WHEN aftersales_category = 'Heritage Parts' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS heritage_parts,
    max(CASE WHEN aftersales_category = 'Tools and Workshop' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS tools_and_workshop,
    max(CASE WHEN aftersales_category = 'Unknown' THEN {'dealer_mix_pct': dealer_mix_pct, 'country_benchmark_mix_pct': country_benchmark_mix_pct, 'gap_pct': gap_pct} END) AS unknown
FROM mix GROUP BY dealer_code, country
ORDER BY dealer_code ASC, country ASC
