"""Generic DataFrame operators for geometries, graphs and skewed keys, with no tenure-specific logic."""
