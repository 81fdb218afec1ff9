"""Read-only reports and backfills.

Each module defines DataFrame transformations, followed by ``(spark, logs)`` entry points that apply
them to a log source. The corresponding ``*_sql`` module is a reference implementation in plain
DuckDB SQL, which the tests compare the Spark plans against.
"""
