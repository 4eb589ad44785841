-- Links holding a non-white-space character, unchanged, numbered by seq.
SELECT seq, row_number() OVER (ORDER BY seq) AS ordinal, link FROM login_links
WHERE regexp_replace(link, '[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]', '', 'g') <> ''
