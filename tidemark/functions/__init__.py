"""Spark SQL expression builders.

They take and return SQL strings, so the same definition can be used in ``selectExpr``, ``where``
and the published views.
"""
