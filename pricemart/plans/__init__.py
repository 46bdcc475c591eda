"""Storage layouts and end-to-end jobs: tables, scope replacement, runs."""
