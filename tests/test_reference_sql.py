"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from gaugeline.plans import  messages, streams
from gaugeline.plans.reference_sql import STREAM_SQL
from gaugeline.testing.compare import compare, duckdb_rows


@pytest.mark.parametrize("name", sorted(STREAM_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streaming_jobs(spark, data_dir, name, scale):
    import os

    folder = os.path.join(data_dir, scale)
    rows = [tuple(r) for r in getattr(streams, name)(spark, folder).collect()]
    _, ref = duckdb_rows(STREAM_SQL[name], folder)
    ok, msg = compare(rows, ref)
    assert ok, msg
