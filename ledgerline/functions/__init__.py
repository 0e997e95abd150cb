"""Column-level helpers: JSON payload access, time conversion and numerics."""
