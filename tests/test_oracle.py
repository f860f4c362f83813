"""Every job with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same, duck
from tidemark.oracle import ORACLE_SQL, JSON_COLUMNS, QUERY_MODULES


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder, request):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(importlib.import_module(QUERY_MODULES[name]), name)
    assert_same(job(spark, data), duck(data), ORACLE_SQL[name], JSON_COLUMNS.get(name, ()))
