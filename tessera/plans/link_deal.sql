-- Kept links dealt round-robin to the selected workers, with an empty status.
WITH s AS (
    SELECT seq, worker_name,
           regexp_replace(link, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS s
    FROM worker_roster WHERE coalesce(selected, false)
),
workers AS (
    SELECT row_number() OVER (ORDER BY seq) AS worker_index, worker_name,
           coalesce(CASE WHEN regexp_full_match(s, '[A-Za-z0-9_-]+') THEN s
                         ELSE nullif(regexp_extract(s, '/d/([^/]*)', 1), '') END, s) AS dest_id
    FROM s WHERE s <> ''
),
n AS (SELECT count(*) AS n FROM workers),
kept AS (
    SELECT seq, link, row_number() OVER (ORDER BY seq) - 1 AS k FROM login_links
    WHERE regexp_replace(link, '[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]', '', 'g') <> ''
)
SELECT (l.k % n.n + 1)::INT AS worker_index, w.worker_name, w.dest_id,
       (l.k // n.n + 1)::BIGINT AS worker_position, l.link, '' AS status
FROM kept l, n
JOIN workers w ON w.worker_index = l.k % n.n + 1
