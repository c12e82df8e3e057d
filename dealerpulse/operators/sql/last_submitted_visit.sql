-- Per dealer its submitted capture with the greatest visit date (text, NULL last), ties to the lowest visit id.
WITH v AS (
WITH w AS (
    SELECT seq, target, CAST(body AS JSON) AS doc, path_dealer_code, path_visit_id
    FROM visit_changes
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), r AS (
    SELECT target,
           coalesce(doc ->> '$.dealer_code', path_dealer_code) AS dealer_code,
           coalesce(doc ->> '$.visit_id', path_visit_id) AS visit_id,
           doc ->> '$.status' AS status, doc ->> '$.form_type' AS form_type, doc ->> '$.visit_date' AS visit_date,
           doc ->> '$.updated_at' AS updated_at, doc ->> '$.submitted_by' AS submitted_by,
           doc ->> '$.recommendation_id' AS recommendation_id,
           CASE WHEN json_type(doc, '$.form_data') IN ('NULL') THEN NULL ELSE CAST(doc -> '$.form_data' AS VARCHAR) END
               AS form_data,
           seq
    FROM w
)
SELECT target, dealer_code, visit_id, status, form_type, visit_date, updated_at, submitted_by, recommendation_id,
       form_data, seq
FROM (SELECT *, row_number() OVER (PARTITION BY target, dealer_code, visit_id ORDER BY seq DESC) AS rn FROM r)
WHERE rn = 1
)
SELECT dealer_code, visit_id, visit_date, submitted_by, form_data, recommendation_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dealer_code ORDER BY visit_date DESC NULLS LAST, visit_id ASC) AS rn
    FROM v WHERE target = 'capture' AND status = 'submitted'
) WHERE rn = 1
