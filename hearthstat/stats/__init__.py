"""Statistical inference from Spark aggregates over the full dataset."""
