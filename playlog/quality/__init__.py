"""Data quality: key tests, quarantine, schema drift and cross-table audits."""
