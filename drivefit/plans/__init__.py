"""Query plans: one function per job, from a folder of raw tables to a DataFrame."""
