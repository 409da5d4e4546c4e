"""Data quality checks on source and fact tables: missing data, dropped rows and anomalies."""
