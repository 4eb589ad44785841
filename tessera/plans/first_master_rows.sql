-- First master row (smallest seq) of each non-null request id.
SELECT request_id, seq, type, gender, docs_status, has_mb, has_contract_mb FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
    FROM permit_requests WHERE request_id IS NOT NULL
) WHERE rn = 1
