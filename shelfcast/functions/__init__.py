"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the expressions are composable, work
with ``selectExpr``, ``where`` and ``spark.sql``, and run inside the JVM.
"""
