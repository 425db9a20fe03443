"""Every query with a SQL statement of its result matches DuckDB on the same tables.

Runs on sf0.01 and on the small ``odd`` copy, which carries NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.oracle_cases import CASES

DATASETS = ["sf0.01", "odd"]
_CONNECTIONS: dict[str, object] = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_result_sql(spark, name, dataset):
    folder = os.path.join(data_root(), dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    job, sql = CASES[name]
    assert_same(job(spark, folder), _con(folder), sql)
