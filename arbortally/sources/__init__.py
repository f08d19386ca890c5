"""Readers for CSV deliveries, uploaded spreadsheets, text reports and Parquet tables."""
