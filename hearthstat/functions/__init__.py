"""Column expressions. All are evaluated natively by Spark, without Python workers."""
