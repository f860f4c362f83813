"""Reusable DataFrame -> DataFrame operators.

Operators are lazy: they take and return DataFrames, never collect rows to
the driver and never depend on temporary view names.
"""
