-- Total rows dealt (view "dealt"), selected workers and mean rows per worker.
WITH s AS (
    SELECT regexp_replace(link, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS s
    FROM worker_roster WHERE coalesce(selected, false)
),
n AS (SELECT count(*)::INT AS workers FROM s WHERE s <> '')
SELECT (SELECT count(*) FROM dealt)::BIGINT AS total_rows, n.workers,
       (SELECT count(*) FROM dealt) / n.workers AS mean_per_worker
FROM n
