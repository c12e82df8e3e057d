-- One row per line_id: number of copies, clean or quarantined, and the sorted reasons.
WITH g AS (
    SELECT line_id, CAST(count(*) AS INTEGER) AS copies, any_value(dealer_code) AS dealer_code,
           any_value(invoice_date) AS invoice_date,
           bool_and(net_amount IS NULL AND sales_actual IS NULL) AS no_sales,
           bool_and(dealer_landing_price IS NULL AND purchase_actual IS NULL) AS no_purchase
    FROM invoice_lines GROUP BY line_id
), r AS (
    SELECT line_id, copies, list_sort(list_filter([
        CASE WHEN dealer_code IS NULL OR trim(dealer_code) = '' THEN 'blank_dealer' END,
        CASE WHEN invoice_date IS NULL THEN 'no_invoice_date' END,
        CASE WHEN no_sales THEN 'no_sales_amount' END,
        CASE WHEN no_purchase THEN 'no_purchase_amount' END], lambda x: x IS NOT NULL)) AS reasons
    FROM g
)
SELECT line_id, copies, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status, reasons FROM r
