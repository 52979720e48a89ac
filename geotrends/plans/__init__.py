"""End-to-end jobs: each reads the raw feeds under a base folder and returns a DataFrame."""
