"""Column expressions built from Spark built-ins (JVM-side, no Python UDFs)."""
