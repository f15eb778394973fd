SELECT * EXCLUDE (time_broken) FROM wide_rows
