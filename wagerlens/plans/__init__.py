"""End-to-end jobs: read a folder of tables, run operators, return a DataFrame."""
