-- Distinct customers per dealer in M4..M1 (May..Aug 2026) and the decline label, per attribute set.
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, invoice_date, customer_code
    FROM invoice_lines
    WHERE invoice_date >= DATE '2026-05-01' AND invoice_date < DATE '2026-09-01'
), c AS (
    SELECT dealer_code,
        count(DISTINCT CASE WHEN invoice_date >= DATE '2026-05-01' AND invoice_date < DATE '2026-06-01' THEN customer_code END) AS c4,
        count(DISTINCT CASE WHEN invoice_date >= DATE '2026-06-01' AND invoice_date < DATE '2026-07-01' THEN customer_code END) AS c3,
        count(DISTINCT CASE WHEN invoice_date >= DATE '2026-07-01' AND invoice_date < DATE '2026-08-01' THEN customer_code END) AS c2,
        count(DISTINCT CASE WHEN invoice_date >= DATE '2026-08-01' AND invoice_date < DATE '2026-09-01' THEN customer_code END) AS c1
    FROM l GROUP BY dealer_code
), s AS (
    SELECT *,
        CASE WHEN c4 > 0 AND c3 < c4 THEN 1 ELSE 0 END + CASE WHEN c3 > 0 AND c2 < c3 THEN 1 ELSE 0 END
            + CASE WHEN c2 > 0 AND c1 < c2 THEN 1 ELSE 0 END AS n,
        0.0 + CASE WHEN c4 > 0 AND c3 < c4 THEN 100.0 * CAST(c4 - c3 AS DOUBLE) / CAST(c4 AS DOUBLE) ELSE 0.0 END
            + CASE WHEN c3 > 0 AND c2 < c3 THEN 100.0 * CAST(c3 - c2 AS DOUBLE) / CAST(c3 AS DOUBLE) ELSE 0.0 END
            + CASE WHEN c2 > 0 AND c1 < c2 THEN 100.0 * CAST(c2 - c1 AS DOUBLE) / CAST(c2 AS DOUBLE) ELSE 0.0 END AS total
    FROM c
), a AS (
    SELECT *, total / CAST(n AS DOUBLE) AS raw FROM s
), attrs AS (
    SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area FROM invoice_lines
)
SELECT t.dealer_code, t.country, t.dealer_master_country, t.region, t.dealer_city, t.district_area,
       CAST(a.c3 AS VARCHAR) || ', ' || CAST(a.c2 AS VARCHAR) || ', ' || CAST(a.c1 AS VARCHAR) AS customer_count_last_3_months,
       CASE WHEN a.n >= 2
            THEN 'Declining: ' || CAST(CAST(sign(raw) * floor(abs(raw) * 100.0 + 0.5) / 100.0 + 0.0 AS DECIMAL(38,2)) AS VARCHAR) || '%'
            ELSE 'Stable' END AS customer_count_trend
FROM attrs t JOIN a USING (dealer_code)
WHERE t.region IN ('Norvania North')
