"""Data quality checks, and audits for issues the checks cannot detect: missing data, duplicates and drift."""
