"""Predefined queries with the signature ``query(spark, data_dir)`` that run on a snapshot directory.

A query that wraps a job runs it against an isolated store in the session's scratch space, so the snapshot
is never modified. Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module,
written for clarity rather than scale; the tests compare the two.
"""
