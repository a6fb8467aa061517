"""Support-desk analytics on Apache Spark.

A job is a function that takes ``(spark, data_dir)``, reads the input tables and returns a DataFrame.
Each job is defined alongside its transformation, which takes and returns DataFrames.
"""
