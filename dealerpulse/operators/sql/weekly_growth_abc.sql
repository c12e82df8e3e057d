-- All-time and ISO-week sales per dealer with week 21 -> 22 growth and fixed thresholds.
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, invoice_date, net_amount FROM invoice_lines
), g AS (
    SELECT dealer_code,
           sum(net_amount) AS total,
           sum(CASE WHEN weekofyear(invoice_date) = 19 THEN net_amount END) AS w19,
           sum(CASE WHEN weekofyear(invoice_date) = 20 THEN net_amount END) AS w20,
           sum(CASE WHEN weekofyear(invoice_date) = 21 THEN net_amount END) AS w21,
           sum(CASE WHEN weekofyear(invoice_date) = 22 THEN net_amount END) AS w22
    FROM l GROUP BY dealer_code
), p AS (
    SELECT *, CASE WHEN CAST(w21 AS DOUBLE) <> 0
                   THEN 100.0 * CAST(w22 - w21 AS DOUBLE) / CAST(w21 AS DOUBLE) END AS pct
    FROM g
)
SELECT dealer_code,
       CAST(round(total, 2) AS DECIMAL(18,2)) AS total_sales,
       CAST(w19 AS DECIMAL(18,2)) AS week_19_sales,
       CAST(w20 AS DECIMAL(18,2)) AS week_20_sales,
       CAST(w21 AS DECIMAL(18,2)) AS week_21_sales,
       CAST(w22 AS DECIMAL(18,2)) AS week_22_sales,
       sign(pct) * floor(abs(pct) * 100.0 + 0.5) / 100.0 + 0.0 AS wow_21_22_growth_pct,
       CASE WHEN total > 260000 THEN 'A' WHEN total > 60000 THEN 'B' ELSE 'C' END AS dealer_ABC_seg
FROM p
