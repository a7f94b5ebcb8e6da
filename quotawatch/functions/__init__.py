"""Column expressions, all evaluated in the JVM (no Python UDFs)."""
