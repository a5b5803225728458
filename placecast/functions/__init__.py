"""Column-level building blocks: every function returns a pyspark Column."""
