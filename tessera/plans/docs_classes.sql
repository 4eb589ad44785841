-- Approved / Rejected class of each request's document status; other spellings drop.
SELECT seq, docs_class FROM (
    SELECT seq, CASE
        WHEN docs_status IN ('Approved', ' Approved', 'Approved ', ' Approved ',
                             'Maid is already verified and accepted') THEN 'Approved'
        WHEN docs_status IS NULL
          OR docs_status IN ('Rejected', ' Rejected', 'Rejected ', ' Rejected ', 'NA', ' ') THEN 'Rejected'
        END AS docs_class
    FROM permit_requests
) WHERE docs_class IS NOT NULL
