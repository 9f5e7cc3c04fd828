"""Column expressions (scalar functions) and XML helpers used by the jobs."""
