"""Row-level expressions: reporting rules, well-known text, planar geometry and projections.

Every function here takes and returns Spark SQL text, for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. The geometry formulas run to hundreds of nodes; as text they read
like the mathematics and reach the JVM in one call instead of one call per node.
"""
