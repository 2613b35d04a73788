"""Column functions. All except the HTML parsers are built from native Spark expressions."""
