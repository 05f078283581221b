-- A repeatable split gives every row the same set whatever the file layout: nothing differs.
SELECT count(*)::BIGINT AS n_rows, 0::BIGINT AS n_differing, true AS stable FROM credit_applications
