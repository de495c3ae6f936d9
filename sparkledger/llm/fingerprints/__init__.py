"""Document fingerprinting using only built-in Spark functions, so no Python runs on executors."""
