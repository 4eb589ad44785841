-- Per queue sheet and capped tier: rows meeting the tier's condition, rows
-- admitted under its cap, and the seq of the last admitted row.
WITH afr AS (
    SELECT DISTINCT nationality FROM nationality_groups WHERE grp = 'African'
),
base AS (
    SELECT p.seq, p.nationality, p.status, p.live_out,
           CASE WHEN p.docs_status IN ('Approved', ' Approved', 'Approved ', ' Approved ',
                                       'Maid is already verified and accepted') THEN 'Approved'
                WHEN p.docs_status IS NULL
                  OR p.docs_status IN ('Rejected', ' Rejected', 'Rejected ', ' Rejected ', 'NA', ' ')
                  THEN 'Rejected' END AS docs_class,
           a.nationality IS NOT NULL AS afr
    FROM permit_requests p LEFT JOIN afr a ON p.nationality = a.nationality
    WHERE p.payment_added = 'No'
),
scoped AS (
    SELECT CASE WHEN docs_class = 'Approved' THEN 'Accepted' ELSE 'Rejected' END AS sheet, *
    FROM base WHERE docs_class IS NOT NULL
    UNION ALL
    SELECT 'Combined' AS sheet, * FROM base WHERE docs_class IS NOT NULL
),
caps(tier, cap) AS (VALUES (6, 80), (7, 60), (8, 70), (10, 60), (11, 40)),
sheets(sheet) AS (VALUES ('Accepted'), ('Rejected'), ('Combined')),
matches AS (
    SELECT s.sheet, c.tier, c.cap, s.seq,
           row_number() OVER (PARTITION BY s.sheet, c.tier ORDER BY s.seq) AS rn
    FROM scoped s JOIN caps c ON
        (c.tier = 6 AND s.nationality = 'Filipina' AND s.status = 'LANDED_IN_DUBAI' AND s.live_out = 'No')
     OR (c.tier = 7 AND s.afr AND s.status = 'LANDED_IN_DUBAI' AND s.live_out = 'No')
     OR (c.tier = 8 AND s.nationality = 'Ethiopian' AND s.status = 'LANDED_IN_DUBAI' AND s.live_out = 'No')
     OR (c.tier = 10 AND s.nationality = 'Filipina' AND s.status = 'LANDED_IN_DUBAI' AND s.live_out = 'Yes')
     OR (c.tier = 11 AND s.afr AND s.status = 'LANDED_IN_DUBAI' AND s.live_out = 'Yes')
)
SELECT sh.sheet, c.tier::INT AS tier,
       count(m.seq)::BIGINT AS qualified,
       least(count(m.seq), c.cap)::BIGINT AS admitted,
       max(m.seq) FILTER (WHERE m.rn <= c.cap) AS last_admitted_seq
FROM sheets sh CROSS JOIN caps c
LEFT JOIN matches m ON m.sheet = sh.sheet AND m.tier = c.tier
GROUP BY sh.sheet, c.tier, c.cap
