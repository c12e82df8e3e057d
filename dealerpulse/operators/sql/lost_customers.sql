-- Customers whose latest line at a dealer is dated June 2025 to May 2026, ranked by their sales in these months.
WITH l AS (
    SELECT DISTINCT ON (line_id) dealer_code, CASE WHEN regexp_matches(customer_code, '[^\s\p{Z}]') THEN customer_code END AS customer_code, invoice_date,
           coalesce(net_amount, sales_actual, 0) AS amt
    FROM invoice_lines WHERE invoice_date IS NOT NULL
), span AS (
    SELECT * FROM l WHERE invoice_date >= DATE '2025-06-01' AND invoice_date < DATE '2026-06-01'
), totals AS (
    SELECT dealer_code, sum(amt) AS total FROM span GROUP BY ALL
), latest AS (
    SELECT dealer_code, customer_code, max(invoice_date) AS last_invoice_date FROM l WHERE customer_code IS NOT NULL GROUP BY ALL
), lost AS (
    SELECT s.dealer_code, s.customer_code, any_value(last_invoice_date) AS last_invoice_date,
           count(DISTINCT date_trunc('month', invoice_date)) AS active_months, CAST(sum(amt) AS DECIMAL(18,2)) AS sales
    FROM span s JOIN latest USING (dealer_code, customer_code) WHERE last_invoice_date < DATE '2026-06-01' GROUP BY ALL
)
SELECT l.*, CASE WHEN total > 0 THEN 100.0 * CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) END AS dealer_share_pct,
       row_number() OVER (PARTITION BY dealer_code ORDER BY sales DESC, customer_code) AS value_rank
FROM lost l JOIN totals USING (dealer_code)
