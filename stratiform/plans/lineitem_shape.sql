-- Rows and columns of lineitem.
SELECT count(*)::BIGINT AS n_rows, 11::BIGINT AS n_cols FROM lineitem
