"""Column expressions that use only built-in Spark functions.

All of them tolerate malformed input and are independent of the session time zone and ANSI mode.
"""
