"""Column-expression builders: everything here returns a ``pyspark.sql.Column``.

They stay inside whole-stage code generation; no Python runs per row.
"""
