"""Column expressions for texts, search terms and package names. All of them run in the JVM."""
