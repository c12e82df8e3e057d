-- Sales, purchases and lines per dealer, attribute set, invoice month and stored category label.
WITH l AS (
    SELECT DISTINCT ON (line_id) * FROM invoice_lines WHERE invoice_date IS NOT NULL
)
SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
       CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, aftersales_category,
       CAST(sum(coalesce(net_amount, sales_actual, 0)) AS DECIMAL(18,2)) AS sales,
       CAST(sum(coalesce(dealer_landing_price, purchase_actual, 0)) AS DECIMAL(18,2)) AS purchases,
       CAST(count(*) AS BIGINT) AS lines
FROM l GROUP BY ALL
