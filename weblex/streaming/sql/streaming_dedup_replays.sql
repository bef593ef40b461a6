-- Every line_id passed through once.
SELECT DISTINCT line_id, file_name, line_no, received_at, line FROM access_log
