"""Spark SQL expressions for parsing the strings and JSON returned by the API."""
