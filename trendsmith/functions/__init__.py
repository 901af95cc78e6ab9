"""Column -> Column helpers. All of them compile to built-in Spark expressions."""
