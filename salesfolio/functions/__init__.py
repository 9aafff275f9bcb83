"""Spark SQL expression builders. Each takes and returns SQL strings for ``selectExpr`` and similar methods."""
