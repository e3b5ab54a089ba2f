"""Scalar SQL expression builders.

Each helper takes and returns Spark SQL strings, so helpers can be nested and passed to
`selectExpr`, `where` and `F.expr`. All of them compile to built-in expressions.
"""
