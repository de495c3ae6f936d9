"""Model training and scoring jobs, built on Spark ML or plain aggregations."""
