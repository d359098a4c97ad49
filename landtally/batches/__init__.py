"""Vectorised helpers that operators run inside tasks, one Arrow batch at a time.

They implement per-vertex computations within a single row, which Spark could only express as
interpreted lambda functions, at five to ten times the cost. Each row's result depends on that row
alone; row matching and all other cross-row logic is left to Spark's joins and aggregations.
"""
