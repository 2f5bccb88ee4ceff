"""Column expressions used across the engine (all JVM-side, no Python UDFs)."""
