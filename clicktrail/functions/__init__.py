"""Column functions: time rendering, URL paths, pixel parsing and JSON text.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""
