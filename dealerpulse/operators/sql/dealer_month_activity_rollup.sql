-- Distinct customers and invoices, sales and purchases per country, dealer and invoice month.
WITH l AS (
    SELECT DISTINCT ON (line_id) * FROM invoice_lines WHERE invoice_date IS NOT NULL
)
SELECT country, dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       CAST(count(DISTINCT customer_code) AS BIGINT) AS customers,
       CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoices,
       CAST(sum(coalesce(net_amount, sales_actual, 0)) AS DECIMAL(18,2)) AS sales,
       CAST(sum(coalesce(dealer_landing_price, purchase_actual, 0)) AS DECIMAL(18,2)) AS purchases
FROM l GROUP BY ALL
