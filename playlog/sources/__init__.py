"""Data sources: stored tables, landed responses, the era file and the site's API."""
