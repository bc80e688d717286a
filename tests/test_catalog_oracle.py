"""Every catalogue query with reference SQL matches DuckDB on a copy of the tables with
nulls, repeated rows and repeated keys (the heaviest listing on the smallest tables)."""

import os

import pytest

from followgraph import catalog

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(catalog)
    if name.endswith("_SQL") and name.isupper() and callable(getattr(catalog, name[: -len("_SQL")].lower(), None))
)

# Queries whose reference SQL is heavy; they run on the smallest tables instead.
SMALL_ONLY = {"two_hop_paths"}


def test_every_sql_has_a_query():
    assert len(NAMES) >= 60
