-- Dealers whose stored brief is stale: submitted capture writes received after the brief was generated.
WITH c AS (
    SELECT coalesce(CAST(body AS JSON) ->> '$.dealer_code', path_dealer_code) AS dealer_code, received_at
    FROM visit_changes
    WHERE target = 'capture' AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
      AND CAST(body AS JSON) ->> '$.status' = 'submitted'
)
SELECT c.dealer_code, max(c.received_at) AS last_submitted_at, CAST(count(*) AS BIGINT) AS captures
FROM c JOIN brief_store b USING (dealer_code)
WHERE b.generated_at < c.received_at
GROUP BY c.dealer_code
