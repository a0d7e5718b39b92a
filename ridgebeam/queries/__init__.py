"""Predefined reports and jobs on the home valuation tables.

Each query takes a SparkSession and the data directory. Queries that write output use a new folder
under ``spark.checkpoint.dir``; call :mod:`ridgebeam.plans` to choose the output location.

Queries expressible in SQL have a DuckDB equivalent in ``sql/<query>.sql``; tests compare the two.
"""
