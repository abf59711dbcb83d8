"""Monitoring for the user loads: sweep history, data freshness and pending fetches."""
