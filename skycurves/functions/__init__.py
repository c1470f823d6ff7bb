"""Column expressions: zones, sky geometry, match ids, measurements and paths."""
