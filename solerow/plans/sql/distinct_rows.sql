SELECT DISTINCT sensor, metric, read_ts, reading + 0.0 AS reading, flags, place FROM batch_rows
