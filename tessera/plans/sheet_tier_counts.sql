-- Males, females and total per status sheet and tier 1..23 of the ranked queues (view "triaged").
WITH tiers AS (SELECT range::INT AS priority FROM range(1, 24)),
sheets(sheet) AS (VALUES ('Accepted'), ('Rejected'))
SELECT s.sheet, t.priority,
       count(q.seq) FILTER (WHERE q.gender = 'Male') AS males,
       count(q.seq) FILTER (WHERE q.gender = 'Female') AS females,
       count(q.seq) AS total
FROM sheets s CROSS JOIN tiers t
LEFT JOIN triaged q ON q.sheet = s.sheet AND q.priority = t.priority
GROUP BY s.sheet, t.priority
