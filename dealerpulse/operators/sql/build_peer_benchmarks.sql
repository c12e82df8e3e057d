-- Mean and median dealer sales and mean customers per dealer by country, region and category over
-- [2025-08-01, 2026-09-01), with ('market+segment', segment from all-region ABC) and without the segment.
WITH seg AS (
WITH ytd AS (
    SELECT dealer_code, max(sales_actual_YTD) AS ytd
    FROM dealer_month
    WHERE year = 2026 AND sales_actual_YTD IS NOT NULL
    GROUP BY dealer_code
), m AS (
    SELECT dealer_code, max(dealer_name) AS dealer_name, max(region) AS region, max(country) AS country,
           max(dealer_city) AS dealer_city
    FROM dealer_master GROUP BY dealer_code
), s AS (
    SELECT y.dealer_code, m.dealer_name, m.region, m.country, m.dealer_city, y.ytd,
           ntile(3) OVER (ORDER BY y.ytd DESC, y.dealer_code ASC) AS tile
    FROM ytd y LEFT JOIN m USING (dealer_code)
)
SELECT dealer_code, dealer_name, region, country, dealer_city,
       CAST(round(ytd, 0) AS DECIMAL(18,0)) AS ytd_sales_eur,
       CAST(tile AS INTEGER) AS quantile,
       CASE tile WHEN 1 THEN 'A' WHEN 2 THEN 'B' ELSE 'C' END AS segment
FROM s
), l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, country, region, customer_code,
           CASE WHEN aftersales_category IS NULL OR trim(aftersales_category) = '' THEN 'Unknown'
                ELSE aftersales_category END AS category,
           coalesce(net_amount, sales_actual, 0) AS amt
    FROM invoice_lines WHERE invoice_date >= DATE '2025-08-01' AND invoice_date < DATE '2026-09-01'
), d AS (
    SELECT dealer_code, country, region, category, sum(amt) AS sales, count(DISTINCT customer_code) AS customers
    FROM l WHERE category IN (SELECT aftersales_category FROM categories) GROUP BY ALL
), ds AS (
    SELECT d.*, s.segment FROM d JOIN seg s USING (dealer_code)
), ranked_ms AS (
    SELECT *, row_number() OVER (PARTITION BY country, region, segment, category ORDER BY sales) AS rn,
           count(*) OVER (PARTITION BY country, region, segment, category) AS cnt FROM ds
), ranked_mo AS (
    SELECT *, row_number() OVER (PARTITION BY country, region, category ORDER BY sales) AS rn,
           count(*) OVER (PARTITION BY country, region, category) AS cnt FROM d
), ms AS (
    SELECT 'market+segment' AS benchmark_set, country, region, segment, category AS aftersales_category,
        CAST(sum(sales) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_sales_per_dealer,
        (CAST(max(CASE WHEN rn = (cnt + 1) // 2 THEN sales END) AS DOUBLE)
            + CAST(max(CASE WHEN rn = cnt // 2 + 1 THEN sales END) AS DOUBLE)) / 2.0 AS median_sales_per_dealer,
        CAST(sum(customers) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_customers_per_dealer,
        CAST(count(*) AS BIGINT) AS dealers
    FROM ranked_ms GROUP BY country, region, segment, category
), mo AS (
    SELECT 'market_only' AS benchmark_set, country, region, CAST(NULL AS VARCHAR) AS segment, category AS aftersales_category,
        CAST(sum(sales) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_sales_per_dealer,
        (CAST(max(CASE WHEN rn = (cnt + 1) // 2 THEN sales END) AS DOUBLE)
            + CAST(max(CASE WHEN rn = cnt // 2 + 1 THEN sales END) AS DOUBLE)) / 2.0 AS median_sales_per_dealer,
        CAST(sum(customers) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_customers_per_dealer,
        CAST(count(*) AS BIGINT) AS dealers
    FROM ranked_mo GROUP BY country, region, category
)
SELECT * FROM ms UNION ALL SELECT * FROM mo
