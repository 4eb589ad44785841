-- Combined queue dealt round-robin to the selected workers, priority groups in
-- order of first appearance, seq within groups.
WITH s AS (
    SELECT seq, worker_name,
           regexp_replace(link, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS s
    FROM worker_roster WHERE coalesce(selected, false)
),
workers AS (
    SELECT row_number() OVER (ORDER BY seq) AS worker_index, worker_name,
           CASE WHEN regexp_full_match(s, '[A-Za-z0-9_-]+') THEN s
                ELSE nullif(regexp_extract(s, '/d/([^/]*)', 1), '') END AS dest_id
    FROM s WHERE s <> ''
),
n AS (SELECT count(*) AS n FROM workers),
rows AS (
    SELECT *, min(seq) OVER (PARTITION BY priority) AS first_seq FROM work_queue
    WHERE sheet = 'Combined' AND request_id IS NOT NULL AND name IS NOT NULL AND priority IS NOT NULL
),
dealt AS (
    SELECT r.*, row_number() OVER (ORDER BY first_seq, seq) - 1 AS k FROM rows r
)
SELECT (d.k % n.n + 1)::INT AS worker_index, w.worker_name, w.dest_id,
       (d.k // n.n + 1)::BIGINT AS worker_position, d.priority, d.request_id, d.name, d.nationality
FROM dealt d, n
JOIN workers w ON w.worker_index = d.k % n.n + 1
