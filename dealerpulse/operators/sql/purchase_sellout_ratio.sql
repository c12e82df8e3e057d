-- Purchases against sales over three months, per dealer and month from its first line to August 2026.
WITH l AS (
    SELECT DISTINCT ON (line_id) dealer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           coalesce(dealer_landing_price, purchase_actual, 0) AS bought, coalesce(net_amount, sales_actual, 0) AS sold
    FROM invoice_lines WHERE invoice_date < DATE '2026-09-01'
), sums AS (
    SELECT dealer_code, month, sum(bought) AS bought, sum(sold) AS sold FROM l GROUP BY ALL
), firsts AS (
    SELECT dealer_code, min(month) AS first FROM sums GROUP BY ALL
), months AS (
    SELECT dealer_code, first, CAST(unnest(generate_series(first, DATE '2026-08-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM firsts
), around AS (
    SELECT m.dealer_code, m.month, first,
           coalesce(sum(bought) FILTER (s.month = m.month), 0) AS purchases, coalesce(sum(sold) FILTER (s.month = m.month), 0) AS sales,
           coalesce(sum(bought) FILTER (s.month > m.month - INTERVAL 3 MONTH), 0) AS p, coalesce(sum(sold) FILTER (s.month > m.month - INTERVAL 3 MONTH), 0) AS s,
           coalesce(sum(bought) FILTER (s.month <= m.month - INTERVAL 3 MONTH), 0) AS p0, coalesce(sum(sold) FILTER (s.month <= m.month - INTERVAL 3 MONTH), 0) AS s0
    FROM months m LEFT JOIN sums s ON s.dealer_code = m.dealer_code AND s.month <= m.month AND s.month > m.month - INTERVAL 6 MONTH
    GROUP BY ALL
), rates AS (
    SELECT dealer_code, month, CAST(purchases AS DECIMAL(18,2)) AS purchases, CAST(sales AS DECIMAL(18,2)) AS sales,
           CASE WHEN month >= first + INTERVAL 2 MONTH AND s > 0 THEN CAST(p AS DOUBLE) / CAST(s AS DOUBLE) END AS ratio_3m,
           CASE WHEN month >= first + INTERVAL 5 MONTH AND p0 > 0 THEN 100.0 * CAST(p - p0 AS DOUBLE) / CAST(p0 AS DOUBLE) END AS purchase_change_pct,
           CASE WHEN month >= first + INTERVAL 5 MONTH AND s0 > 0 THEN 100.0 * CAST(s - s0 AS DOUBLE) / CAST(s0 AS DOUBLE) END AS sales_change_pct
    FROM around
)
SELECT *, coalesce(purchase_change_pct < -15 AND sales_change_pct >= 0, false) AS restocking_risk FROM rates
