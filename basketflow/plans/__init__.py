"""Jobs of the order and delivery analytics engine.

Each module offers DataFrame-level functions (current tables in, report out)
and ``*_job(spark, data_dir)`` wrappers that read a folder of raw extracts.
"""
