"""Column expressions and column-name helpers. Nothing here triggers a Spark job."""
