-- Default share per calendar month of application.
SELECT strftime(applied_at, '%Y-%m') AS month,
       count(*)::BIGINT AS n,
       count(*) FILTER (WHERE loan_status = 1)::BIGINT AS n_default,
       count(*) FILTER (WHERE loan_status = 1) / count(*) AS share
FROM credit_applications
WHERE loan_status IS NOT NULL
GROUP BY 1
ORDER BY 1
