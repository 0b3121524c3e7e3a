"""Runnable jobs.  Each takes ``(spark, data_dir)`` — the folder holding the input tables
— and returns a DataFrame; streaming jobs run to completion and return their table."""
