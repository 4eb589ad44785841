-- Rows dealt to each selected worker (view "dealt"), idle workers with 0.
WITH s AS (
    SELECT seq, worker_name,
           regexp_replace(link, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS s
    FROM worker_roster WHERE coalesce(selected, false)
),
workers AS (
    SELECT row_number() OVER (ORDER BY seq)::INT AS worker_index, worker_name FROM s WHERE s <> ''
)
SELECT w.worker_index, w.worker_name, count(d.worker_index)::BIGINT AS rows
FROM workers w LEFT JOIN dealt d ON d.worker_index = w.worker_index
GROUP BY w.worker_index, w.worker_name
