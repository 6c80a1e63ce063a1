"""DataFrame -> DataFrame operators and Spark-side estimators."""
