-- Class shares of loan_status within each branch.
WITH counts AS (
    SELECT branch_code, loan_status AS label, count(*)::BIGINT AS n
    FROM credit_applications
    GROUP BY branch_code, loan_status
)
SELECT branch_code, label, n,
       n / sum(CASE WHEN label IS NOT NULL THEN n END) OVER (PARTITION BY branch_code) AS share,
       sum(n) OVER (PARTITION BY branch_code)::BIGINT AS n_branch
FROM counts
QUALIFY label IS NOT NULL
