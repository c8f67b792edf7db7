"""Column-expression helpers whose defaults differ from Spark's own."""
