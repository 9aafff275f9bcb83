"""Models trained with Spark MLlib. Each result includes back-test or held-out rows for evaluation."""
