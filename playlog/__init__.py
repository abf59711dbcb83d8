"""Loads, models and analyses a concert archive on Apache Spark."""
