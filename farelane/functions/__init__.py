"""Column expressions. Each one is built from Spark SQL functions and never raises on bad data."""
