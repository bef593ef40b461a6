-- One row per line_id (copies are identical).
SELECT DISTINCT line_id, file_name, line_no, received_at, line FROM access_log
