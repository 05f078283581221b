-- Each application with what was known of the applicant's other applications when it was made.
WITH made AS (
    SELECT DISTINCT applicant_id, application_id, applied_at FROM credit_applications
), history AS (
    SELECT m.applicant_id, m.application_id, m.applied_at,
           count(DISTINCT h.application_id) AS n_earlier,
           count(DISTINCT h.application_id) FILTER (WHERE h.received_at >= m.applied_at - INTERVAL 365 DAY) AS n_earlier_year,
           max(h.applied_at) AS last_applied_at,
           max(h.amount) FILTER (WHERE NOT isnan(h.amount)) AS max_amount_earlier
    FROM made m
    LEFT JOIN credit_applications h
        ON h.applicant_id = m.applicant_id AND h.application_id <> m.application_id AND h.received_at < m.applied_at
    GROUP BY ALL
)
SELECT a.*, h.n_earlier, h.n_earlier_year, h.last_applied_at, h.max_amount_earlier
FROM credit_applications a
JOIN history h USING (applicant_id, application_id, applied_at)
