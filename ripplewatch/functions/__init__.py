"""Scalar and aggregate SQL expression builders.

Functions take and return Spark SQL strings, which keeps formulas readable and composable with
f-strings. Use them with ``selectExpr``, ``functions.expr`` or the helpers in :mod:`.columns`.
"""
