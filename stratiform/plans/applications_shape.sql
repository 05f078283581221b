-- Rows and columns of the credit applications table.
SELECT count(*)::BIGINT AS n_rows, 18::BIGINT AS n_cols FROM credit_applications
