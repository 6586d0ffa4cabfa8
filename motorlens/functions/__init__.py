"""Column expressions shared by the jobs, and the per-page HTML helper."""
