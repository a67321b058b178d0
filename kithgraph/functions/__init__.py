"""Column expressions for text fields, dates and ages. All of them run inside the JVM."""
