-- Tier counts of the Combined sheet, tiers 1..23 (view "triaged").
WITH tiers AS (SELECT range::INT AS priority FROM range(1, 24))
SELECT t.priority,
       count(q.seq) FILTER (WHERE q.gender = 'Male') AS males,
       count(q.seq) FILTER (WHERE q.gender = 'Female') AS females,
       count(q.seq) AS total
FROM tiers t LEFT JOIN triaged q ON q.priority = t.priority AND q.sheet = 'Combined'
GROUP BY t.priority
