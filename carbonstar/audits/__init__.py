"""Data quality audits for the reports: dropped, double-counted and late-arriving records."""
