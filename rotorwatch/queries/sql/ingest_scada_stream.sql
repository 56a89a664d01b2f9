SELECT * FROM logged_records
