"""Expression builders and other small helpers shared by the operators.

Expressions are SQL strings for use with ``selectExpr``, ``where`` and ``expr``. An expression over hundreds of
columns takes seconds to build with the Column API, one JVM call at a time, but milliseconds to parse from a string.
"""
