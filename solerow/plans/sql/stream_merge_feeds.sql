SELECT * FROM record_snapshot UNION SELECT * FROM record_log
