-- Keyed, exact 20% test holdout of labels stratified on toxic, seed 42.
-- Quota: test is held out of all rows; class c keeps floor(n_c * kept / n),
-- leftover places go to the largest remainders, ties to the smaller label.
-- Rows rank within their class by md5('42:' || key) || key.
WITH counts AS (
    SELECT toxic AS label, count(*)::BIGINT AS n_c
    FROM labels
    GROUP BY 1
),
test_base AS (
    SELECT label, n_c, sum(n_c) OVER () AS r,
           sum(n_c) OVER () - CAST(ceil(CAST(0.2 AS DOUBLE) * sum(n_c) OVER ()) AS BIGINT) AS kept
    FROM counts
),
test_rem AS (
    SELECT *, (n_c * kept) // r AS base, (n_c * kept) % r AS rem FROM test_base
),
test_quota AS (
    SELECT label, n_c,
           n_c - base - CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                  <= kept - sum(base) OVER () THEN 1 ELSE 0 END AS n_test
    FROM test_rem
),
quotas AS (
    SELECT label, n_c AS n, n_test, 0::BIGINT AS n_val FROM test_quota
),
ranked AS (
    SELECT t.*, row_number() OVER (
               PARTITION BY toxic
               ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)) || CAST(doc_id AS VARCHAR)) AS rk
    FROM labels t
)
SELECT ranked.* EXCLUDE (rk), CASE WHEN rk <= q.n_test THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quotas q ON ranked.toxic = q.label
