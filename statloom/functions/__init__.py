"""Column expressions (``Column -> Column``) for text, numbers and dates.

Every helper is a native Spark expression, so it stays inside whole-stage code generation.
"""
