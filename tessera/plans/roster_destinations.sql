-- Destination id of every roster link, and the id or the stripped link.
WITH s AS (
    SELECT seq,
           regexp_replace(link, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS s
    FROM worker_roster
),
d AS (
    SELECT seq, s, CASE WHEN regexp_full_match(s, '[A-Za-z0-9_-]+') THEN s
                        ELSE nullif(regexp_extract(s, '/d/([^/]*)', 1), '') END AS dest_id
    FROM s
)
SELECT seq, dest_id, coalesce(dest_id, s) AS dest_id_or_link FROM d
