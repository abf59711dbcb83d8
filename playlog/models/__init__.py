"""Warehouse models: staging, the show calendar, the setlist report and song statistics."""
