"""Quality filtering with built-in Spark functions only: no Python runs on the executors."""
