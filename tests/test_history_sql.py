"""Jobs on history, devices and places return the same rows as their reference SQL."""

import os

import pytest

from gaugeline.plans import devices, history
from gaugeline.plans.history_sql import HISTORY_MEANS_SQL, HISTORY_SQL
from gaugeline.testing.compare import compare, duckdb_rows


@pytest.mark.parametrize("name", [*HISTORY_SQL, *HISTORY_MEANS_SQL])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_same_rows(spark, data_dir, odd, name, scale):
    folder = odd if scale == "odd" else os.path.join(data_dir, scale)
    job = getattr(history, name, None) or getattr(devices, name)
    rows = [tuple(r) for r in job(spark, folder).collect()]
    _, wanted = duckdb_rows((HISTORY_SQL | HISTORY_MEANS_SQL)[name], folder)
    ok, message = compare(rows, wanted, rel=1e-9 if name in HISTORY_MEANS_SQL else 0.0)
    assert ok and rows, message
