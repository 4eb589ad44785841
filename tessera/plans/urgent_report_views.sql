-- The report sheets (queues in view "triaged" and their views without African
-- nationals other than Ethiopians) cut to tiers 1 to 5 and renumbered in order.
WITH afr AS (
    SELECT DISTINCT nationality FROM nationality_groups WHERE grp = 'African'
),
urgent AS (
    SELECT * FROM triaged WHERE priority BETWEEN 1 AND 5
),
views AS (
    SELECT u.sheet || ' No-Africans' AS sheet, u.position, u.seq, u.priority, u.request_id,
           u.name, u.nationality, u.type, u.gender, u.days_waiting, u.docs_class
    FROM urgent u LEFT JOIN afr a ON u.nationality = a.nationality
    WHERE a.nationality IS NULL OR u.nationality = 'Ethiopian'
),
both_kinds AS (
    SELECT sheet, position, seq, priority, request_id, name, nationality, type, gender, days_waiting, docs_class
    FROM urgent
    UNION ALL
    SELECT * FROM views
)
SELECT sheet, row_number() OVER (PARTITION BY sheet ORDER BY position) AS position, seq, priority,
       request_id, name, nationality, type, gender, days_waiting, docs_class
FROM both_kinds
