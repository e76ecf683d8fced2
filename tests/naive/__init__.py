"""Brute-force reference implementations of the queries, processing one batch or event at a time in plain loops.

They share no logic with the library. Each is named after its query, takes a `World`, and yields
dicts containing at least the query's output columns.
"""

from tests.naive import control, final, landing, records

__all__ = ["control", "final", "landing", "records"]
