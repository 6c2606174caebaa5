"""Column expressions for the normalisation rules.

Everything here builds :class:`pyspark.sql.Column` objects from built-in
functions, so the rules run inside the JVM and stay within whole-stage code
generation or the interpreted higher-order functions; no Python runs per row.
"""
