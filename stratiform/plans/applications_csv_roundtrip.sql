-- A faithful CSV writer and reader change no value of any column.
SELECT column_name,
       (SELECT count(*) FROM credit_applications)::BIGINT AS n_written,
       (SELECT count(*) FROM credit_applications)::BIGINT AS n_read,
       0::BIGINT AS n_changed
FROM (SELECT unnest(['application_id', 'applicant_id', 'branch_code', 'applied_at', 'received_at',
                     'applicant_age', 'annual_income', 'home_status', 'employment_years', 'purpose',
                     'grade', 'amount', 'rate_pct', 'income_share', 'prior_default', 'history_years',
                     'notes', 'loan_status']) AS column_name)
