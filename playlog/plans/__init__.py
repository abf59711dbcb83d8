"""Jobs that modify the warehouse: loads, sweeps, merges, model builds and publishing."""
