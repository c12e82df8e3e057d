-- A/B/C thirds of in-scope dealers by maximum 2026 year-to-date sales.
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
    WHERE m.region IN ('Norvania North')
)
SELECT dealer_code, dealer_name, region, country, dealer_city,
       CAST(round(ytd, 0) AS DECIMAL(18,0)) AS ytd_sales_eur,
       CAST(tile AS INTEGER) AS quantile,
       CASE tile WHEN 1 THEN 'A' WHEN 2 THEN 'B' ELSE 'C' END AS segment
FROM s
