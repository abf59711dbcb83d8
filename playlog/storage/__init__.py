"""Storage layer: the warehouse, exports, and scratch space on shared storage."""
