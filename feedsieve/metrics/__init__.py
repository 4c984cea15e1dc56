"""Metrics for the daily job: volumes, data quality rates, the validation report and alerts."""
