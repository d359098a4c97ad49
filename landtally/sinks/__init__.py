"""Writers for report tables, keyed tables and map features."""
