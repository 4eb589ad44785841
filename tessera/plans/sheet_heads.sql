-- First 100 rows of each queue sheet by position.
SELECT sheet, position, seq, request_id, priority FROM (
    SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY position) AS rn FROM work_queue
) WHERE rn <= 100
