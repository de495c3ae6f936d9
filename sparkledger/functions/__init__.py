"""Column expressions for money, text, time and web requests. All of them run in the JVM."""
