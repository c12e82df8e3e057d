-- Dealer-month sales and distinct lines once every invoice line has streamed in.
WITH l AS (
    SELECT DISTINCT ON (line_id) * FROM invoice_lines WHERE invoice_date IS NOT NULL
)
SELECT dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       CAST(sum(coalesce(net_amount, sales_actual, 0)) AS DECIMAL(18,2)) AS sales, CAST(count(*) AS BIGINT) AS lines
FROM l GROUP BY ALL
