"""Column expressions shared by the jobs (names, timestamps, lap times, lineage)."""
