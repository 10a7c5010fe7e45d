"""Batch jobs for log cleaning, attempt validation, feature engineering, splitting and export."""
