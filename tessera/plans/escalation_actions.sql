-- What the merge does with each distinct escalated request id (batch priority 24).
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
        FROM escalations WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
m AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
        FROM permit_requests WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
screened AS (
    SELECT f.request_id, f.seq, m.seq AS master_seq,
           coalesce(m.has_mb = 'Yes', false) OR coalesce(m.has_contract_mb = 'Yes', false) AS has_flag,
           CASE WHEN m.docs_status IN ('Approved', ' Approved', 'Maid is already verified and accepted') THEN 'Accepted'
                WHEN m.docs_status IN ('Rejected', ' Rejected', 'NA', ' ') THEN 'Rejected' END AS target
    FROM firsts f LEFT JOIN m ON f.request_id = m.request_id
),
existing AS (
    SELECT * FROM (
        SELECT sheet, request_id, priority,
               row_number() OVER (PARTITION BY sheet, request_id ORDER BY position) AS rn
        FROM work_queue WHERE sheet IN ('Accepted', 'Rejected') AND request_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.request_id, s.seq,
       CASE WHEN s.master_seq IS NULL THEN 'no_master'
            WHEN s.has_flag THEN 'has_mb'
            WHEN s.target IS NULL THEN 'no_status'
            WHEN e.request_id IS NULL THEN 'inserted'
            WHEN e.priority < 24 THEN 'relabelled'
            ELSE 'moved' END AS action,
       CASE WHEN s.master_seq IS NOT NULL AND NOT s.has_flag THEN s.target END AS sheet
FROM screened s
LEFT JOIN existing e ON e.sheet = s.target AND e.request_id = s.request_id
