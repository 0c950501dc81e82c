"""Data quality audits for missing or duplicate source data and issues masked by the KPI's lenient rules."""
