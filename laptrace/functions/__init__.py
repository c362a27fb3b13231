"""Column expressions: pure, row-level, JVM-side (no Python UDFs)."""
