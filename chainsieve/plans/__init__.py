"""Whole jobs over a folder of tables.

Each query function takes ``(spark, root)``, where ``root`` is a folder with
one Parquet table per name, and returns a lazy DataFrame. Functions whose
name starts with ``run_`` also write their outputs.
"""
