"""Spark jobs that turn scraped house listings into analysis-ready tables."""
