-- Reporting segment of each Combined queue row: the last of nine rules that holds.
WITH afr AS (
    SELECT DISTINCT nationality FROM nationality_groups WHERE grp = 'African'
),
q AS (
    SELECT w.*, a.nationality IS NOT NULL AS afr
    FROM work_queue w LEFT JOIN afr a ON w.nationality = a.nationality
    WHERE w.sheet = 'Combined'
)
SELECT seq, CASE
    WHEN priority = 16 AND NOT coalesce(nationality IN ('Ethiopian', 'Indian'), false) THEN 'LAWP Other'
    WHEN priority = 16 AND nationality = 'Indian' THEN 'LAWP Indian'
    WHEN priority = 16 AND nationality = 'Ethiopian' THEN 'LAWP Ethiopian'
    WHEN type = 'CC' AND NOT coalesce(nationality = 'Filipina' OR nationality = 'Ethiopian' OR afr, false)
         AND priority IN (5, 23) THEN 'CC in exit Other'
    WHEN type = 'CC' AND afr AND priority IN (5, 18, 20, 22, 23) THEN 'CC in exit African'
    WHEN type = 'CC' AND nationality = 'Ethiopian' AND priority IN (5, 9, 19, 21, 23) THEN 'CC in exit Ethiopian'
    WHEN type = 'CC' AND nationality = 'Filipina' AND priority IN (3, 5, 12, 17, 23) THEN 'CC in exit Filipina'
    WHEN type = 'CC' AND priority IN (6, 7, 8, 10, 11, 14, 15) THEN 'CC landed in dubai'
    WHEN type = 'MV' THEN 'MV'
    END AS segment
FROM q
