"""Batch entry points. Each takes a SparkSession and paths, and is safe to rerun."""
