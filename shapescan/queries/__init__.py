"""Predefined reports over the tables of a cytology lab network.

Every report is a function of ``(spark, data_dir)``, where ``data_dir`` contains one
``<table>.parquet`` per table. Reports that write files or tables also accept an ``output_dir``, which
defaults to scratch space. The ``*_sql`` modules define equivalent DuckDB reference queries, and
the tests compare the results.
"""
