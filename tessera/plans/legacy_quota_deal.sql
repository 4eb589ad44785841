-- Combined queue sorted by priority (nulls last) then seq, dealt to PC_1 and PC_2.
WITH k AS (
    SELECT *, row_number() OVER (ORDER BY priority ASC NULLS LAST, seq) - 1 AS k FROM work_queue
    WHERE sheet = 'Combined' AND request_id IS NOT NULL AND name IS NOT NULL
)
SELECT 'PC_' || CAST(k % 2 + 1 AS VARCHAR) AS worker_name, (k // 2 + 1)::BIGINT AS worker_position,
       priority, request_id, name, type, gender, priority_name
FROM k
