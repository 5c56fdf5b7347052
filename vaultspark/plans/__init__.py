"""Runnable warehouse jobs over a folder of landed retail feeds.

Each job takes ``(spark, data_dir)`` -- ``data_dir`` holds the feeds as
``<feed>.parquet`` -- builds the layers it needs lazily and returns the
answer as a DataFrame.  Jobs that write tables write them under a fresh
folder of the session's warehouse (see ``vaultspark.session``).
"""
