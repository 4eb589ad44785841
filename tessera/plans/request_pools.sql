-- Acceptable pools of each Combined queue row, by preference.
SELECT q.seq, p.choice::INT AS choice, p.pool, q.gender AS pool_gender
FROM work_queue q JOIN pool_preferences p ON q.nationality = p.category
WHERE q.sheet = 'Combined'
