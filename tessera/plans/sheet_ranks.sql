-- Each sheet re-ranked by priority, longest waiting, then seq (nulls and NaN last).
WITH q AS (
    SELECT sheet, seq, priority,
           CASE WHEN isnan(days_waiting) THEN NULL ELSE days_waiting END AS days_waiting
    FROM work_queue
)
SELECT sheet, row_number() OVER (PARTITION BY sheet ORDER BY priority ASC NULLS LAST,
                                 days_waiting DESC NULLS LAST, seq) AS rank,
       seq, priority, days_waiting
FROM q
