"""Transformations of call-detail records: cleaning, the three call reports and analyses of them.

Each ``*_sql`` module restates its neighbour's results in DuckDB SQL, which the tests compare against.
"""
