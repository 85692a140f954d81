"""Column expressions shared by the jobs: lenient JSON reads, rounding, text."""
