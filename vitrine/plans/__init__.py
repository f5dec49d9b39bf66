"""End-to-end jobs that move data between zones and write report tables."""
