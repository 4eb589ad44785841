-- Accepted / Rejected / null under the narrower status lists.
SELECT seq, CASE
    WHEN docs_status IN ('Approved', ' Approved', 'Maid is already verified and accepted') THEN 'Accepted'
    WHEN docs_status IN ('Rejected', ' Rejected', 'NA', ' ') THEN 'Rejected'
    END AS status_class
FROM permit_requests
