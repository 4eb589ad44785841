-- Selected workers with a usable link, numbered by seq, with destination ids.
WITH s AS (
    SELECT seq, worker_name,
           regexp_replace(link, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS s
    FROM worker_roster WHERE coalesce(selected, false)
)
SELECT row_number() OVER (ORDER BY seq)::INT AS worker_index, seq, worker_name,
       CASE WHEN regexp_full_match(s, '[A-Za-z0-9_-]+') THEN s
            ELSE nullif(regexp_extract(s, '/d/([^/]*)', 1), '') END AS dest_id,
       count(*) OVER (PARTITION BY worker_name) > 1 AS duplicate_name
FROM s WHERE s <> ''
