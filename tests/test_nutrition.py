"""Food tables: energy table, lookup, group sizes, key and reference audits, calorie targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from larkspur.plans.catalog import table_shapes
from tests.conftest import duck_rows


def test_table_shapes(spark, small):
    got = {r.table_name: (r.n_rows, r.n_columns) for r in table_shapes(spark, small).collect()}
    _, rows = duck_rows(small, "SELECT count(*) FROM ticks")
    assert got["ticks"] == (rows[0][0], 21)
    assert got["transitions"][1] == 10
