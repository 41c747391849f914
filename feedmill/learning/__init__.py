"""Machine learning models for event data, trained and applied on Spark."""
