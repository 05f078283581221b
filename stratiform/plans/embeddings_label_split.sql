-- Keyed 64/16/20 split of embeddings on label, seed 42; the vectors pass through.
-- Quotas: test is held out of all rows, then validation out of the rest at
-- val / (train + val) in double precision; class c keeps floor(n_c * kept / n),
-- leftover places go to the largest remainders, ties to the smaller label.
-- Rows rank within their class by md5('42:' || key) || key.
WITH counts AS (
    SELECT label AS label, count(*)::BIGINT AS n_c
    FROM embeddings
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
val_base AS (
    SELECT label, n_c, n_test, n_c - n_test AS r_c, sum(n_c - n_test) OVER () AS r,
           sum(n_c - n_test) OVER ()
             - CAST(ceil((CAST(0.16 AS DOUBLE) / (CAST(0.64 AS DOUBLE) + CAST(0.16 AS DOUBLE)))
                         * sum(n_c - n_test) OVER ()) AS BIGINT) AS kept
    FROM test_quota
),
val_rem AS (
    SELECT *, (r_c * kept) // r AS base, (r_c * kept) % r AS rem FROM val_base
),
quotas AS (
    SELECT label, n_c AS n, n_test,
           r_c - base - CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                  <= kept - sum(base) OVER () THEN 1 ELSE 0 END AS n_val
    FROM val_rem
),
ranked AS (
    SELECT t.*, row_number() OVER (
               PARTITION BY label
               ORDER BY md5('42:' || CAST(vec_id AS VARCHAR)) || CAST(vec_id AS VARCHAR)) AS rk
    FROM embeddings t
)
SELECT ranked.* EXCLUDE (rk), CASE WHEN rk <= q.n_test THEN 'test' WHEN rk <= q.n_test + q.n_val THEN 'val' ELSE 'train' END AS split
FROM ranked JOIN quotas q ON ranked.label = q.label
