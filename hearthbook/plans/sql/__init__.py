"""DuckDB SQL statements of the rows some jobs must return, one file per job.

Each file reads the case tables as views named after the tables; the tests run it
and compare its rows with the Spark job of the same name.
"""
