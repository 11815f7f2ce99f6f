"""Model training, comparison, inference and explanation with Spark MLlib."""
