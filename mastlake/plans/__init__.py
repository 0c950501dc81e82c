"""Batch jobs for usage records, lookups, the daily subscriber KPI and the customer table."""
