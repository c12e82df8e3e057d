-- Jun..Aug 2026 turnover above the country mean combined with few or stale invoices (reference 2026-08-31).
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, country, dealer_code, invoice_date, invoice_number, net_amount
    FROM invoice_lines WHERE invoice_date >= DATE '2026-06-01' AND invoice_date < DATE '2026-09-01'
), d AS (
    SELECT country, dealer_code, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(18,2)) AS turnover,
           CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoice_count,
           CAST(DATE '2026-08-31' - max(invoice_date) AS INTEGER) AS recency_days
    FROM l GROUP BY country, dealer_code
), a AS (
    SELECT *, CAST(sum(turnover) OVER (PARTITION BY country) AS DOUBLE)
              / CAST(count(*) OVER (PARTITION BY country) AS DOUBLE) AS avg_turnover
    FROM d
)
SELECT country, dealer_code, turnover, invoice_count, recency_days, avg_turnover,
       CAST(turnover AS DOUBLE) > avg_turnover AS high_turnover,
       (invoice_count < 2 OR recency_days > 30) AS low_activity,
       CAST(turnover AS DOUBLE) > avg_turnover AND (invoice_count < 2 OR recency_days > 30) AS flag
FROM a
