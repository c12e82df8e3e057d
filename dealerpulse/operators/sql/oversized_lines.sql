-- Lines over 100 times their category's median amount, with the month's sales with and without them.
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, aftersales_category,
           CAST(coalesce(net_amount, sales_actual, 0) AS DECIMAL(18,2)) AS amount
    FROM invoice_lines
), sorted AS (
    SELECT aftersales_category, CAST(abs(amount) * 100 AS HUGEINT) AS cents, row_number() OVER w AS i, count(*) OVER (PARTITION BY aftersales_category) AS n
    FROM l WHERE amount <> 0 WINDOW w AS (PARTITION BY aftersales_category ORDER BY abs(amount))
), typical AS (  -- both middle amounts, one counted twice where the number is odd
    SELECT aftersales_category AS category, sum(CASE WHEN n % 2 = 1 THEN 2 * cents ELSE cents END) AS twice
    FROM sorted WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
), judged AS (
    SELECT l.*, CAST(twice AS DOUBLE) / 200.0 AS typical_amount, coalesce(CAST(abs(amount) * 100 AS HUGEINT) * 2 > 100 * twice, false) AS oversized
    FROM l LEFT JOIN typical ON l.aftersales_category IS NOT DISTINCT FROM category
)
SELECT line_id, dealer_code, invoice_month, aftersales_category, amount, typical_amount,
       CAST((SELECT sum(m.amount) FROM judged m WHERE m.dealer_code = j.dealer_code AND m.invoice_month = j.invoice_month) AS DECIMAL(18,2)) AS month_sales,
       CAST(CASE WHEN invoice_month IS NOT NULL THEN coalesce((SELECT sum(m.amount) FROM judged m
            WHERE m.dealer_code = j.dealer_code AND m.invoice_month = j.invoice_month AND NOT m.oversized), 0) END AS DECIMAL(18,2)) AS month_sales_without
FROM judged j WHERE oversized
