"""Column expressions for text, numbers, pay and keyword rules. All of them run in the JVM."""
