-- Attributes of each (country, dealer) from its latest dated line; ties to the greatest attributes, NULL lowest.
SELECT country, dealer_code, dealer_master_country, region, dealer_city, district_area,
       invoice_date AS last_invoice_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY country, dealer_code ORDER BY invoice_date DESC,
        dealer_master_country DESC NULLS LAST, region DESC NULLS LAST, dealer_city DESC NULLS LAST,
        district_area DESC NULLS LAST) AS rn
    FROM invoice_lines WHERE invoice_date IS NOT NULL
) WHERE rn = 1
