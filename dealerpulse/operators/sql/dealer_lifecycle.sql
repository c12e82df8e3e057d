-- First and last invoice month before 2026-09-01, months with lines and the life-cycle status per dealer.
WITH m AS (
    SELECT DISTINCT dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS m
    FROM invoice_lines WHERE invoice_date IS NOT NULL AND invoice_date < DATE '2026-09-01'
), d AS (
    SELECT dealer_code, min(m) AS first_invoice_month, max(m) AS last_invoice_month, CAST(count(*) AS BIGINT) AS active_months
    FROM m GROUP BY dealer_code
)
SELECT dealer_code, first_invoice_month, last_invoice_month, active_months,
       CASE WHEN last_invoice_month < DATE '2026-06-01' THEN 'lapsed'
            WHEN first_invoice_month >= DATE '2025-09-01' THEN 'new' ELSE 'active' END AS status
FROM d
