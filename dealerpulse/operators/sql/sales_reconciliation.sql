-- Invoiced against reported sales and purchases per dealer and month found on either side.
WITH l AS (
    SELECT DISTINCT ON (line_id) dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           coalesce(net_amount, sales_actual, 0) AS sold, coalesce(dealer_landing_price, purchase_actual, 0) AS bought
    FROM invoice_lines WHERE invoice_date IS NOT NULL
), invoiced AS (
    SELECT dealer_code, month, CAST(sum(sold) AS DECIMAL(18,2)) AS invoiced_sales, CAST(sum(bought) AS DECIMAL(18,2)) AS invoiced_purchases, true AS i FROM l GROUP BY dealer_code, month
), reported AS (
    SELECT dealer_code, make_date(year, month, 1) AS month, max(sales_actual_MTD) AS reported_sales, max(purchase_actual_MTD) AS reported_purchases, true AS r
    FROM dealer_month WHERE month BETWEEN 1 AND 12 AND year BETWEEN 1 AND 9999 GROUP BY dealer_code, make_date(year, month, 1)
)
SELECT dealer_code, month, CASE WHEN i AND r THEN 'both' WHEN i THEN 'invoices_only' ELSE 'reports_only' END AS status,
       invoiced_sales, reported_sales, CAST(reported_sales - invoiced_sales AS DECIMAL(18,2)) AS sales_gap,
       CASE WHEN invoiced_sales > 0 THEN 100.0 * CAST(reported_sales - invoiced_sales AS DOUBLE) / CAST(invoiced_sales AS DOUBLE) END AS sales_gap_pct,
       invoiced_purchases, reported_purchases, CAST(reported_purchases - invoiced_purchases AS DECIMAL(18,2)) AS purchases_gap,
       CASE WHEN invoiced_purchases > 0 THEN 100.0 * CAST(reported_purchases - invoiced_purchases AS DOUBLE) / CAST(invoiced_purchases AS DOUBLE) END AS purchases_gap_pct
FROM invoiced FULL JOIN reported USING (dealer_code, month)
