"""Column expressions for time, spherical geometry, grids and aggregates. All run in the JVM."""
