"""Column expressions built as Spark SQL strings.

Each function takes SQL expressions and returns one, for use in ``selectExpr``, ``where`` or ``expr``. A SQL string
needs one JVM call regardless of the number of columns, whereas a tree of ``Column`` objects needs several per node.
"""
