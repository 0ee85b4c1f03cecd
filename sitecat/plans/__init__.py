"""Runnable batch jobs and queries.

Each takes a session and the input tables (a folder, or ``Inputs``) and returns a DataFrame. Those that
write take an ``output`` folder too; without one they write to the session's scratch space. A ``*_sql``
module states the results of its neighbour in DuckDB SQL, for the tests to compare against.
"""
