"""Column expressions and date/time helpers shared by all jobs."""
