"""Column expressions. They run inside the JVM and never trigger a Spark job."""
