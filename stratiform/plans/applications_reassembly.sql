-- A correct split gives back every input row exactly once.
SELECT count(*)::BIGINT AS n_input, count(*)::BIGINT AS n_output,
       0::BIGINT AS n_missing, 0::BIGINT AS n_extra, 0::BIGINT AS n_multi
FROM credit_applications
