"""Column expressions evaluated entirely in the JVM. Arguments are column names or SQL expressions."""
