-- Aug 2026 (the month before the latest invoice month) against Mar..Jul 2026 per (country, dealer).
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, country, dealer_code, invoice_date, invoice_number,
           coalesce(dealer_landing_price, purchase_actual, 0) AS pa, coalesce(net_amount, sales_actual, 0) AS sa
    FROM invoice_lines
    WHERE invoice_date >= DATE '2026-03-01' AND invoice_date < DATE '2026-09-01'
), mth AS (
    SELECT country, dealer_code, date_trunc('month', invoice_date) AS month,
           sum(pa) AS p, sum(sa) AS s, count(DISTINCT invoice_number) AS i
    FROM l GROUP BY ALL
), k AS (
    SELECT country, dealer_code,
        max(CASE WHEN month = DATE '2026-08-01' THEN p END) AS cur_p,
        max(CASE WHEN month = DATE '2026-08-01' THEN s END) AS cur_s,
        max(CASE WHEN month = DATE '2026-08-01' THEN i END) AS cur_i,
        count(CASE WHEN month < DATE '2026-08-01' THEN 1 END) AS n_hist,
        sum(CASE WHEN month < DATE '2026-08-01' THEN p END) AS sum_p,
        sum(CASE WHEN month < DATE '2026-08-01' THEN s END) AS sum_s,
        sum(CASE WHEN month < DATE '2026-08-01' THEN i END) AS sum_i,
        coalesce(max(CASE WHEN month = DATE '2026-03-01' THEN p END), 0) AS p0,
        coalesce(max(CASE WHEN month = DATE '2026-04-01' THEN p END), 0) AS p1,
        coalesce(max(CASE WHEN month = DATE '2026-05-01' THEN p END), 0) AS p2,
        coalesce(max(CASE WHEN month = DATE '2026-06-01' THEN p END), 0) AS p3,
        coalesce(max(CASE WHEN month = DATE '2026-07-01' THEN p END), 0) AS p4,
        coalesce(max(CASE WHEN month = DATE '2026-03-01' THEN s END), 0) AS s0,
        coalesce(max(CASE WHEN month = DATE '2026-04-01' THEN s END), 0) AS s1,
        coalesce(max(CASE WHEN month = DATE '2026-05-01' THEN s END), 0) AS s2,
        coalesce(max(CASE WHEN month = DATE '2026-06-01' THEN s END), 0) AS s3,
        coalesce(max(CASE WHEN month = DATE '2026-07-01' THEN s END), 0) AS s4,
        coalesce(max(CASE WHEN month = DATE '2026-03-01' THEN i END), 0) AS i0,
        coalesce(max(CASE WHEN month = DATE '2026-04-01' THEN i END), 0) AS i1,
        coalesce(max(CASE WHEN month = DATE '2026-05-01' THEN i END), 0) AS i2,
        coalesce(max(CASE WHEN month = DATE '2026-06-01' THEN i END), 0) AS i3,
        coalesce(max(CASE WHEN month = DATE '2026-07-01' THEN i END), 0) AS i4
    FROM mth GROUP BY country, dealer_code
    HAVING max(CASE WHEN month = DATE '2026-08-01' THEN i END) IS NOT NULL
), a AS (
    SELECT *,
        CASE WHEN n_hist > 0 THEN CAST(sum_p AS DOUBLE) / CAST(n_hist AS DOUBLE) END AS avg_p,
        CASE WHEN n_hist > 0 THEN CAST(sum_s AS DOUBLE) / CAST(n_hist AS DOUBLE) END AS avg_s,
        CASE WHEN n_hist > 0 THEN CAST(sum_i AS DOUBLE) / CAST(n_hist AS DOUBLE) END AS avg_i
    FROM k
), g AS (
    SELECT *,
        CASE WHEN avg_p > 0 THEN (CAST(cur_p AS DOUBLE) - avg_p) / avg_p * 100.0 END AS g_p,
        CASE WHEN avg_s > 0 THEN (CAST(cur_s AS DOUBLE) - avg_s) / avg_s * 100.0 END AS g_s,
        CASE WHEN avg_i > 0 THEN (CAST(cur_i AS DOUBLE) - avg_i) / avg_i * 100.0 END AS g_i
    FROM a
), sc AS (
    SELECT *, 0.8 * g_s + 0.2 * g_i AS score FROM g
), latest AS (
    SELECT country, dealer_code, dealer_master_country, region, dealer_city, district_area FROM (
        SELECT *, row_number() OVER (PARTITION BY country, dealer_code ORDER BY invoice_date DESC,
            dealer_master_country DESC NULLS LAST, region DESC NULLS LAST, dealer_city DESC NULLS LAST,
            district_area DESC NULLS LAST) AS rn
        FROM invoice_lines WHERE invoice_date IS NOT NULL) WHERE rn = 1
)
SELECT sc.country, sc.dealer_code, la.dealer_master_country, la.region, la.dealer_city, la.district_area,
    DATE '2026-08-01' AS current_reporting_month, 'Aug-2026' AS current_month_name,
    'Mar-2026, Apr-2026, May-2026, Jun-2026, Jul-2026' AS historical_month_sequence,
    concat_ws(', ', CAST(CAST(round(p0, 1) AS DECIMAL(38,1)) AS VARCHAR), CAST(CAST(round(p1, 1) AS DECIMAL(38,1)) AS VARCHAR),
        CAST(CAST(round(p2, 1) AS DECIMAL(38,1)) AS VARCHAR), CAST(CAST(round(p3, 1) AS DECIMAL(38,1)) AS VARCHAR),
        CAST(CAST(round(p4, 1) AS DECIMAL(38,1)) AS VARCHAR)) AS historical_purchase_values,
    sign(avg_p) * floor(abs(avg_p) * 10.0 + 0.5) / 10.0 + 0.0 AS dealer_avg_monthly_purchase_value,
    CAST(round(cur_p, 1) AS DOUBLE) AS current_month_purchase_value,
    sign(g_p) * floor(abs(g_p) * 10.0 + 0.5) / 10.0 + 0.0 AS purchase_growth_pct,
    concat_ws(', ', CAST(CAST(round(s0, 1) AS DECIMAL(38,1)) AS VARCHAR), CAST(CAST(round(s1, 1) AS DECIMAL(38,1)) AS VARCHAR),
        CAST(CAST(round(s2, 1) AS DECIMAL(38,1)) AS VARCHAR), CAST(CAST(round(s3, 1) AS DECIMAL(38,1)) AS VARCHAR),
        CAST(CAST(round(s4, 1) AS DECIMAL(38,1)) AS VARCHAR)) AS historical_sales_values,
    sign(avg_s) * floor(abs(avg_s) * 10.0 + 0.5) / 10.0 + 0.0 AS dealer_avg_monthly_sales_revenue,
    CAST(round(cur_s, 1) AS DOUBLE) AS current_month_sales_revenue,
    sign(g_s) * floor(abs(g_s) * 10.0 + 0.5) / 10.0 + 0.0 AS sales_growth_pct,
    concat_ws(', ', CAST(CAST(i0 AS DECIMAL(38,1)) AS VARCHAR), CAST(CAST(i1 AS DECIMAL(38,1)) AS VARCHAR),
        CAST(CAST(i2 AS DECIMAL(38,1)) AS VARCHAR), CAST(CAST(i3 AS DECIMAL(38,1)) AS VARCHAR),
        CAST(CAST(i4 AS DECIMAL(38,1)) AS VARCHAR)) AS historical_invoice_counts,
    sign(avg_i) * floor(abs(avg_i) * 10.0 + 0.5) / 10.0 + 0.0 AS dealer_avg_monthly_sales_invoice_count,
    CAST(cur_i AS DOUBLE) AS current_month_sales_invoice_count,
    sign(g_i) * floor(abs(g_i) * 10.0 + 0.5) / 10.0 + 0.0 AS invoice_growth_pct,
    sign(score) * floor(abs(score) * 10.0 + 0.5) / 10.0 + 0.0 AS turnover_score,
    CAST(n_hist AS BIGINT) AS historical_months_available,
    CASE WHEN n_hist <= 3 THEN 'Data <= 3 Months Available' WHEN score IS NULL THEN 'Cannot Comment'
         WHEN score > 5 THEN 'High Turnover' ELSE 'Low Turnover' END AS turnover_tag,
    CASE WHEN n_hist <= 3 THEN 'Data <= 3 Months Available' WHEN g_p IS NULL THEN 'Cannot Comment'
         WHEN g_p < -15 THEN 'Low Activity' WHEN g_p > 15 THEN 'High Activity' ELSE 'Stable Activity' END AS activity_tag,
    CASE WHEN n_hist <= 3 THEN 'Data <= 3 Months Available' WHEN g_i IS NULL THEN 'Cannot Comment'
         WHEN g_i > 10 THEN 'High Invoice Momentum' WHEN g_i < -10 THEN 'Low Invoice Momentum'
         ELSE 'Stable Invoice Momentum' END AS invoice_momentum_tag,
    CASE WHEN n_hist <= 3 THEN 'Data <= 3 Months Available'
         WHEN score IS NULL OR g_p IS NULL THEN 'Cannot Comment - Historical Average Is Zero'
         ELSE (CASE WHEN score > 5 THEN 'High Turnover' ELSE 'Low Turnover' END)
              || (CASE WHEN g_p < -15 THEN ', Low Activity' ELSE ', High Activity' END) END AS dealer_segment,
    CASE WHEN n_hist <= 3 THEN 'Data <= 3 Months Available' WHEN score IS NULL OR g_p IS NULL THEN 'Cannot Comment'
         WHEN score > 5 THEN (CASE WHEN g_p < -15 THEN 'Replenishment Opportunity' ELSE 'Growth Opportunity' END)
         ELSE (CASE WHEN g_p < -15 THEN 'Dealer At Risk' ELSE 'Sell-Out Improvement Opportunity' END) END AS ai_opportunity_tag,
    CASE WHEN n_hist <= 3 THEN 'Cannot Comment' WHEN g_p IS NULL THEN 'Cannot Comment'
         WHEN g_p <= -40 THEN 'Critical' WHEN g_p <= -25 THEN 'High' WHEN g_p < -15 THEN 'Medium' ELSE 'Normal' END
         AS purchase_risk_level
FROM sc LEFT JOIN latest la ON la.dealer_code = sc.dealer_code AND la.country IS NOT DISTINCT FROM sc.country
WHERE la.region IN ('Norvania North')
