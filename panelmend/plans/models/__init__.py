"""Features and models for credit classification, fitted with Spark ML or from Spark aggregates."""
