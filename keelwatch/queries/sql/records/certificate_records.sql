SELECT * FROM all_certificate_records WHERE position IS NULL
