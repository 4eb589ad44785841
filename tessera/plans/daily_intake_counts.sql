-- Requests per UTC export day and document class ('Other' when unclassified).
SELECT CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(CASE
           WHEN docs_status IN ('Approved', ' Approved', 'Approved ', ' Approved ',
                                'Maid is already verified and accepted') THEN 'Approved'
           WHEN docs_status IS NULL
             OR docs_status IN ('Rejected', ' Rejected', 'Rejected ', ' Rejected ', 'NA', ' ') THEN 'Rejected'
       END, 'Other') AS docs_class,
       count(*) AS rows
FROM permit_requests
GROUP BY ALL
