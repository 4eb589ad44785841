-- Typed-in lines stripped of Unicode white space, empty ones dropped, numbered by seq.
WITH s AS (
    SELECT seq, regexp_replace(line, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS mb
    FROM status_lookups
)
SELECT seq, row_number() OVER (ORDER BY seq) AS line_no, mb FROM s WHERE mb <> ''
