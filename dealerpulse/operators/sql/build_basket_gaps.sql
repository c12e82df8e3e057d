-- Co-ordering confidence per dealer and ordered category pair against the dealer's master country,
-- over orders in [2025-08-01, 2026-09-01); kept where the dealer is below its country.
WITH o AS (
    SELECT DISTINCT ON (order_line_id) order_line_id, dealer_code, order_number, aftersales_category
    FROM purchase_orders WHERE order_date >= DATE '2025-08-01' AND order_date < DATE '2026-09-01'
), bc AS (
    SELECT DISTINCT dealer_code, order_number, aftersales_category AS category FROM o
    WHERE aftersales_category IS NOT NULL AND trim(aftersales_category) <> ''
), m AS (
    SELECT dealer_code, max(dealer_name) AS dealer_master_name, max(country) AS country, max(region) AS region,
           max(dealer_city) AS dealer_city
    FROM dealer_master GROUP BY dealer_code
), ante AS (
    SELECT bc.dealer_code, m.country, bc.category AS x, count(*) AS da
    FROM bc JOIN m USING (dealer_code) GROUP BY ALL
), joint AS (
    SELECT a.dealer_code, a.category AS x, b.category AS y, count(*) AS dj
    FROM bc a JOIN bc b ON a.dealer_code = b.dealer_code AND a.order_number = b.order_number AND a.category <> b.category
    GROUP BY ALL
), cj AS (
    SELECT m.country, j.x, j.y, sum(j.dj) AS cj FROM joint j JOIN m USING (dealer_code) GROUP BY ALL
), ca AS (
    SELECT country, x, sum(da) AS ca FROM ante GROUP BY ALL
), cand AS (
    SELECT a.dealer_code, a.country, a.x, c.y, a.da, coalesce(j.dj, 0) AS dj, c.cj, ca.ca
    FROM ante a
    JOIN cj c ON c.country IS NOT DISTINCT FROM a.country AND c.x = a.x
    JOIN ca ON ca.country IS NOT DISTINCT FROM a.country AND ca.x = a.x
    LEFT JOIN joint j ON j.dealer_code = a.dealer_code AND j.x = a.x AND j.y = c.y
), conf AS (
    SELECT *, 100.0 * CAST(dj AS DOUBLE) / CAST(da AS DOUBLE) AS dc, 100.0 * CAST(cj AS DOUBLE) / CAST(ca AS DOUBLE) AS cc
    FROM cand
), dist AS (
    SELECT dealer_code, district_area FROM (
        SELECT dealer_code, district_area, row_number() OVER (PARTITION BY dealer_code
            ORDER BY invoice_date DESC, district_area DESC NULLS LAST) AS rn
        FROM invoice_lines WHERE invoice_date IS NOT NULL) WHERE rn = 1
)
SELECT c.country, c.dealer_code, m.dealer_master_name, m.dealer_city, d.district_area, m.region,
       c.x AS antecedent_category, c.y AS below_benchmark_category,
       sign(cc) * floor(abs(cc) * 100.0 + 0.5) / 100.0 + 0.0 AS country_confidence_pct,
       sign(dc) * floor(abs(dc) * 100.0 + 0.5) / 100.0 + 0.0 AS dealer_confidence_pct,
       sign(cc - dc) * floor(abs(cc - dc) * 100.0 + 0.5) / 100.0 + 0.0 AS confidence_gap_pct,
       CAST(ca AS BIGINT) AS country_antecedent_baskets, CAST(cj AS BIGINT) AS country_joint_baskets,
       CAST(da AS BIGINT) AS dealer_antecedent_baskets, CAST(dj AS BIGINT) AS dealer_joint_baskets,
       DATE '2025-08-01' AS analysis_period_start, DATE '2026-09-01' AS analysis_period_end_exclusive
FROM conf c JOIN m USING (dealer_code) LEFT JOIN dist d USING (dealer_code)
WHERE dc < cc
