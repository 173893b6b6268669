"""Column expressions shared by the jobs: reading rules, rounding, hashing."""
