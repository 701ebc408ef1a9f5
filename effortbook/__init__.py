"""Project-portfolio and effort analytics on PySpark."""
