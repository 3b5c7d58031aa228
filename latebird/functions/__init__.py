"""Column expressions. All are built-in Spark SQL and run in the JVM."""
