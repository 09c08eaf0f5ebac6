"""Column expressions shared by the operators.

All of these build ``pyspark.sql.Column`` objects from built-in functions, so
they run inside whole-stage code generation; none of them is a Python UDF.
"""
