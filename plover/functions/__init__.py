"""Column expressions: tokenising, keys, byte/text conversion, greetings and record lines.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; nothing is a Python UDF.
"""
