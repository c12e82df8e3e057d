-- Sales in the three months before and after each submitted visit's month, against the change over all dealers.
WITH changes AS (
    SELECT seq, coalesce(body->>'dealer_code', path_dealer_code) AS dealer_code, coalesce(body->>'visit_id', path_visit_id) AS visit_id,
           body->>'status' AS status, body->>'visit_date' AS visit_date
    FROM visit_changes WHERE target = 'capture' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), visits AS (
    SELECT *, try_cast(CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN visit_date END AS DATE) AS day
    FROM (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY dealer_code, visit_id ORDER BY seq DESC) = 1) WHERE status = 'submitted'
), l AS (
    SELECT DISTINCT ON (line_id) dealer_code, date_trunc('month', invoice_date) AS month, coalesce(net_amount, sales_actual, 0) AS amt FROM invoice_lines
), sums AS (
    SELECT dealer_code, month, sum(amt) AS amt FROM l GROUP BY ALL
), around AS (
    SELECT v.dealer_code, visit_id, day AS visit_date,
           coalesce(sum(amt) FILTER (s.dealer_code = v.dealer_code AND month < date_trunc('month', day)), 0) AS b, coalesce(sum(amt) FILTER (s.dealer_code = v.dealer_code AND month > date_trunc('month', day)), 0) AS a,
           coalesce(sum(amt) FILTER (month < date_trunc('month', day)), 0) AS all_b, coalesce(sum(amt) FILTER (month > date_trunc('month', day)), 0) AS all_a
    FROM visits v LEFT JOIN sums s ON month >= date_trunc('month', day) - INTERVAL 3 MONTH AND month <= date_trunc('month', day) + INTERVAL 3 MONTH
    WHERE date_trunc('month', day) + INTERVAL 3 MONTH < DATE '2026-09-01' GROUP BY ALL
), pct AS (
    SELECT *, CASE WHEN b > 0 THEN 100.0 * CAST(a - b AS DOUBLE) / CAST(b AS DOUBLE) END AS own,
           CASE WHEN all_b > 0 THEN 100.0 * CAST(all_a - all_b AS DOUBLE) / CAST(all_b AS DOUBLE) END AS everyone
    FROM around
)
SELECT dealer_code, visit_id, visit_date, CAST(b AS DECIMAL(18,2)) AS sales_before, CAST(a AS DECIMAL(18,2)) AS sales_after,
       own AS change_pct, everyone AS all_dealers_change_pct, own - everyone AS lead_pct
FROM pct
