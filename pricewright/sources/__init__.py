"""Read input tables and publish new table versions."""
