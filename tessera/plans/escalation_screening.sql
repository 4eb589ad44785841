-- Each escalation row with its first master row, strict status class and eligibility.
WITH m AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
        FROM permit_requests WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
j AS (
    SELECT e.seq, e.request_id, m.seq AS master_seq, m.has_mb, m.has_contract_mb,
           CASE WHEN m.docs_status IN ('Approved', ' Approved', 'Maid is already verified and accepted') THEN 'Accepted'
                WHEN m.docs_status IN ('Rejected', ' Rejected', 'NA', ' ') THEN 'Rejected' END AS status_class,
           e.seq = min(e.seq) OVER (PARTITION BY e.request_id) AS first_flag
    FROM escalations e LEFT JOIN m ON e.request_id = m.request_id
)
SELECT seq, request_id, master_seq, status_class,
       master_seq IS NOT NULL AND coalesce(has_mb, '') <> 'Yes' AND coalesce(has_contract_mb, '') <> 'Yes'
           AND status_class IS NOT NULL AS eligible,
       request_id IS NOT NULL AND first_flag AS first_in_batch
FROM j
