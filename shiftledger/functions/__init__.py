"""Row-level transformations as Spark SQL expressions.

Each function takes and returns SQL strings for use in `selectExpr`, `where` or `F.expr`. A thirty-column
projection then needs one Py4J call instead of hundreds, and runs entirely in the JVM.
"""
