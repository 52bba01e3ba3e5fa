"""Models trained with Spark ML on validated works."""
