-- Guidance per KPI with notes, in fixed order: period lines, money units and notes from the metadata document.
WITH o(kpi_name, position) AS (
    VALUES ('mom_decline', 1), ('high_turnover_low_activity', 2), ('sale_revenue_vs_target', 3),
           ('purchase_revenue_vs_target', 4), ('abc_segmentation', 5), ('customer_trend', 6), ('revenue_yoy', 7)
), d AS (
    SELECT o.position, m.kpi_name, CAST(m.document AS JSON) AS doc
    FROM kpi_metadata m JOIN o USING (kpi_name)
    WHERE json_valid(m.document) AND json_type(CAST(m.document AS JSON)) = 'OBJECT'
      AND json_type(CAST(m.document AS JSON), '$.llm_instructions') = 'ARRAY'
      AND json_array_length(CAST(m.document AS JSON), '$.llm_instructions') > 0
)
SELECT CAST(position AS INTEGER) AS position, kpi_name,
    coalesce((SELECT list(k || ': ' || (doc -> '$.reporting_period_logic' ->> k) ORDER BY i)
              FROM (SELECT unnest(json_keys(doc, '$.reporting_period_logic')) AS k,
                           generate_subscripts(json_keys(doc, '$.reporting_period_logic'), 1) AS i)),
             CAST([] AS VARCHAR[])) AS period_lines,
    coalesce((SELECT list_sort(list(DISTINCT u)) FROM (
                SELECT doc -> '$.metrics' -> k ->> 'unit' AS u
                FROM (SELECT unnest(json_keys(doc, '$.metrics')) AS k))
              WHERE u IN ('EUR', 'GBP', 'USD')), CAST([] AS VARCHAR[])) AS units,
    CAST(doc -> '$.llm_instructions' AS VARCHAR[]) AS notes
FROM d
