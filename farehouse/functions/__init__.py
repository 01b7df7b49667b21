"""Column expressions built entirely from Spark built-in functions.

Arguments are column names or SQL expressions. Functions ending in ``_sql`` return SQL strings, so
a rule spanning twenty columns takes one JVM call instead of hundreds.
"""
