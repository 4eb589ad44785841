-- Queue rows with both a request id and a name.
SELECT seq, sheet, request_id, name FROM work_queue
WHERE request_id IS NOT NULL AND name IS NOT NULL
