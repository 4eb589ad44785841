-- Kept links dealt in order to PC_1 and PC_2.
WITH kept AS (
    SELECT seq, link, row_number() OVER (ORDER BY seq) - 1 AS k FROM login_links
    WHERE regexp_replace(link, '[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]', '', 'g') <> ''
)
SELECT seq, 'PC_' || CAST(k % 2 + 1 AS VARCHAR) AS worker_name, (k // 2 + 1)::BIGINT AS worker_position, link
FROM kept
