"""Column expressions composed from Spark's built-in functions.

Invalid input returns null instead of raising, regardless of ANSI mode or the session time zone.
"""
