"""Features, models, tuning and evaluation on top of `pyspark.ml`."""
