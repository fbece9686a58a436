"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the result can be used in
`selectExpr`, `where` and `spark.sql` and stays within whole-stage codegen.
"""
