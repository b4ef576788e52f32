"""Column expressions: time parsing, JSON access and banding, all JVM-side."""
