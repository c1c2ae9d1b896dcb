"""An air-quality data warehouse on Spark: batch loads, refreshes, streaming, reports and models."""
