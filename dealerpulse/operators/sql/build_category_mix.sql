-- Dealer and country shares of each listed category over [2025-08-01, 2026-09-01), zero-filled.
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
