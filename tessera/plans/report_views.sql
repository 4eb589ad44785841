-- The three ranked queues (view "triaged") plus, for each, a view without
-- African nationals other than Ethiopians, renumbered in the inherited order.
WITH afr AS (
    SELECT DISTINCT nationality FROM nationality_groups WHERE grp = 'African'
),
views AS (
    SELECT t.sheet || ' No-Africans' AS sheet, t.position AS inherited, t.seq, t.priority, t.request_id,
           t.name, t.nationality, t.type, t.gender, t.days_waiting, t.docs_class
    FROM triaged t LEFT JOIN afr a ON t.nationality = a.nationality
    WHERE a.nationality IS NULL OR t.nationality = 'Ethiopian'
)
SELECT sheet, position, seq, priority, request_id, name, nationality, type, gender, days_waiting, docs_class
FROM triaged
UNION ALL
SELECT sheet, row_number() OVER (PARTITION BY sheet ORDER BY inherited) AS position, seq, priority,
       request_id, name, nationality, type, gender, days_waiting, docs_class
FROM views
