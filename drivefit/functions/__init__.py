"""Column expressions shared by the checks, scores and reports."""
