"""Structured Streaming jobs that keep warehouse tables current as files land.

Rows can arrive years late, so no job uses a watermark that would drop them. Every job produces the same table
regardless of how its input is batched or ordered, and can be stopped and restarted at any point.
"""
