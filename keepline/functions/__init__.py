"""Scalar expression builders that take and return Spark SQL strings.

SQL strings compose inside `selectExpr`, `where` and lambda bodies, and a whole expression is sent to the JVM
in one call. Only Spark built-in functions are used; there are no UDFs.
"""
