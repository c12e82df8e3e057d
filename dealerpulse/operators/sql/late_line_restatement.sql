-- Dealer-months before 2026-09-01 whose sales moved through lines loaded at or after the cutoff.
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, invoice_date, loaded_at,
           coalesce(net_amount, sales_actual, 0) AS amt
    FROM invoice_lines WHERE invoice_date IS NOT NULL AND invoice_date < DATE '2026-09-01'
)
SELECT dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       CAST(coalesce(sum(CASE WHEN loaded_at < TIMESTAMPTZ '2026-09-01 00:00:00+00' THEN amt END), 0) AS DECIMAL(18,2))
           AS sales_at_cutoff,
       CAST(sum(amt) AS DECIMAL(18,2)) AS sales_now,
       CAST(count(CASE WHEN loaded_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' THEN 1 END) AS BIGINT) AS late_lines
FROM l GROUP BY ALL
HAVING count(CASE WHEN loaded_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' THEN 1 END) > 0
