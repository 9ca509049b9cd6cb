"""Transformations of the service desk tables: the ticket report and ticket analytics.

Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, which the tests compare against.
"""
