-- Validity periods of each dealer's attributes: the set on most lines of a month, runs of equal sets made one row.
WITH raw AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month, coalesce(net_amount, sales_actual, 0) AS amt,
           nullif(trim(country, ' '), '') AS a, nullif(trim(dealer_master_country, ' '), '') AS b, nullif(trim(region, ' '), '') AS c,
           nullif(trim(dealer_city, ' '), '') AS d, nullif(trim(district_area, ' '), '') AS e
    FROM invoice_lines WHERE invoice_date IS NOT NULL
), l AS (
    SELECT dealer_code, month, amt, max(a) OVER (PARTITION BY dealer_code, lower(a)) AS a, max(b) OVER (PARTITION BY dealer_code, lower(b)) AS b,
           max(c) OVER (PARTITION BY dealer_code, lower(c)) AS c, max(d) OVER (PARTITION BY dealer_code, lower(d)) AS d, max(e) OVER (PARTITION BY dealer_code, lower(e)) AS e
    FROM raw
), sets AS (
    SELECT dealer_code, month, a, b, c, d, e, count(*) AS n FROM l GROUP BY dealer_code, month, a, b, c, d, e
    QUALIFY row_number() OVER (PARTITION BY dealer_code, month ORDER BY count(*) DESC, a DESC NULLS LAST, b DESC NULLS LAST, c DESC NULLS LAST, d DESC NULLS LAST, e DESC NULLS LAST) = 1
), starts AS (
    SELECT *, lag(month) OVER w IS NULL OR (a, b, c, d, e) IS DISTINCT FROM lag((a, b, c, d, e)) OVER w AS is_start FROM sets WINDOW w AS (PARTITION BY dealer_code ORDER BY month)
), periods AS (
    SELECT dealer_code, month AS valid_from, CAST(lead(month) OVER (PARTITION BY dealer_code ORDER BY month) - INTERVAL 1 DAY AS DATE) AS valid_to, a, b, c, d, e
    FROM starts WHERE is_start
)
SELECT p.dealer_code, valid_from, valid_to, p.a AS country, p.b AS dealer_master_country, p.c AS region, p.d AS dealer_city, p.e AS district_area,
       count(*) AS lines, CAST(sum(amt) AS DECIMAL(18,2)) AS sales
FROM periods p JOIN l ON l.dealer_code = p.dealer_code AND month >= valid_from AND (valid_to IS NULL OR month <= valid_to)
GROUP BY ALL
