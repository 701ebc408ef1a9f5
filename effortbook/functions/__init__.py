"""Spark SQL expression builders shared by the models."""
