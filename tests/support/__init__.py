"""Pure-Python reference implementations of the jobs, and small test warehouses to compare results on."""
