-- Approved and rejected Combined queue rows per segment (all nine, zeros kept),
-- a Total row, and the quota of 100 minus Total's rejected on every row.
WITH afr AS (
    SELECT DISTINCT nationality FROM nationality_groups WHERE grp = 'African'
),
q AS (
    SELECT w.*, a.nationality IS NOT NULL AS afr
    FROM work_queue w LEFT JOIN afr a ON w.nationality = a.nationality
    WHERE w.sheet = 'Combined'
),
seg AS (
    SELECT docs_status, CASE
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
),
names(segment) AS (
    VALUES ('MV'), ('CC landed in dubai'), ('CC in exit Filipina'), ('CC in exit Ethiopian'),
           ('CC in exit African'), ('CC in exit Other'), ('LAWP Ethiopian'), ('LAWP Indian'), ('LAWP Other')
),
counts AS (
    SELECT n.segment,
           count(*) FILTER (WHERE s.docs_status = 'Approved') AS approved,
           count(*) FILTER (WHERE s.docs_status = 'Rejected') AS rejected
    FROM names n LEFT JOIN seg s ON s.segment = n.segment
    GROUP BY n.segment
),
with_total AS (
    SELECT segment, approved, rejected FROM counts
    UNION ALL
    SELECT 'Total', sum(approved), sum(rejected) FROM counts
)
SELECT segment, approved::BIGINT AS approved, rejected::BIGINT AS rejected,
       (approved + rejected)::BIGINT AS total,
       (100 - (SELECT sum(rejected) FROM counts))::BIGINT AS remaining_quota
FROM with_total
