"""Operators for preparing language-model training text, as Spark DataFrame jobs."""
