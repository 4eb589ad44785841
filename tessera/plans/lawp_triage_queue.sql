-- Ranked queues of unpaid requests where the Accepted and Rejected sheets hold only
-- LAWP rows (caps counted over those rows) and the Combined sheet holds every row.
WITH afr AS (
    SELECT DISTINCT nationality FROM nationality_groups WHERE grp = 'African'
),
base AS (
    SELECT p.seq, p.request_id, p.name, p.nationality, p.type, p.gender, p.client_note,
           CASE WHEN isnan(p.flight_days) THEN NULL ELSE p.flight_days END AS fl,
           CASE WHEN isnan(p.days_waiting) THEN NULL ELSE p.days_waiting END AS w,
           CASE WHEN isnan(p.days_to_leave) THEN NULL ELSE p.days_to_leave END AS dl,
           p.status, p.live_out, p.stage, p.outcome, p.attested_gcc, p.mfa, p.gcc,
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
    FROM base WHERE docs_class IS NOT NULL AND outcome IS NOT DISTINCT FROM 'LAWP'
    UNION ALL
    SELECT 'Combined' AS sheet, * FROM base WHERE docs_class IS NOT NULL
),
flags AS (
    SELECT *,
        coalesce(nationality = 'Filipina' AND status = 'LANDED_IN_DUBAI' AND live_out = 'No', false) AS m6,
        coalesce(afr AND status = 'LANDED_IN_DUBAI' AND live_out = 'No', false) AS m7,
        coalesce(nationality = 'Ethiopian' AND status = 'LANDED_IN_DUBAI' AND live_out = 'No', false) AS m8,
        coalesce(nationality = 'Filipina' AND status = 'LANDED_IN_DUBAI' AND live_out = 'Yes', false) AS m10,
        coalesce(afr AND status = 'LANDED_IN_DUBAI' AND live_out = 'Yes', false) AS m11
    FROM scoped
),
counted AS (
    SELECT *,
        coalesce(sum(m6::INT) OVER prior, 0) AS n6,
        coalesce(sum(m7::INT) OVER prior, 0) AS n7,
        coalesce(sum(m8::INT) OVER prior, 0) AS n8,
        coalesce(sum(m10::INT) OVER prior, 0) AS n10,
        coalesce(sum(m11::INT) OVER prior, 0) AS n11
    FROM flags
    WINDOW prior AS (PARTITION BY sheet ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
classified AS (
    SELECT *, CASE
        WHEN type = 'MV' AND client_note = 'SUPER_ANGRY_CLIENT' THEN 1
        WHEN type = 'MV' AND client_note = 'PRIORITIZE_VISA' THEN 2
        WHEN nationality = 'Filipina' AND fl > 2 AND fl < 4 THEN 3
        WHEN type = 'MV' AND w > 5 THEN 4
        WHEN dl < 5 THEN 5
        WHEN m6 AND n6 < 80 THEN 6
        WHEN m7 AND n7 < 60 THEN 7
        WHEN m8 AND n8 < 70 THEN 8
        WHEN nationality = 'Ethiopian' AND stage = 'Pending COC' AND w > 10 AND live_out = 'No' THEN 9
        WHEN m10 AND n10 < 60 THEN 10
        WHEN m11 AND n11 < 40 THEN 11
        WHEN nationality = 'Filipina' AND fl >= 4 AND fl <= 7 THEN 12
        WHEN type = 'MV' AND w <= 5 THEN 13
        WHEN status = 'LANDED_IN_DUBAI' AND live_out = 'No' THEN 14
        WHEN status = 'LANDED_IN_DUBAI' AND live_out = 'Yes' THEN 15
        WHEN outcome = 'LAWP' THEN 16
        WHEN nationality = 'Filipina' AND fl > 7 AND fl <= 14 THEN 17
        WHEN afr AND attested_gcc = 'Yes' THEN 18
        WHEN nationality = 'Ethiopian' AND stage = 'Pending Exit Permit' THEN 19
        WHEN afr AND mfa = 'Yes' THEN 20
        WHEN nationality = 'Ethiopian' AND stage = 'Pending COC' THEN 21
        WHEN afr AND gcc = 'Yes' THEN 22
        ELSE 23 END AS priority
    FROM counted
)
SELECT sheet,
       row_number() OVER (PARTITION BY sheet ORDER BY priority, w DESC NULLS LAST, seq) AS position,
       seq, priority, request_id, name, nationality, type, gender, w AS days_waiting, docs_class
FROM classified
