"""Jobs that use messages more than once parse them, and look up their IDs, only once."""

from __future__ import annotations

import datetime as dt

import pytest

from gaugeline.plans import devices, messages
from gaugeline.schema import MESSAGE
from gaugeline.streaming import jobs

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def folder(spark, tmp_path):
    texts = [f"p:gw/{kind},{value},{1_741_000_000_000 + value}" for kind, value in (("noise", 4), ("noise", 8), ("noise", 9), ("co2", 6))]
    rows = [{"seq": i, "queue": "q", "correlation_id": f"c{i}", "redelivered": False, "payload": text, "arrival_time": START} for i, text in enumerate(texts)]
    spark.createDataFrame([tuple(r[f.name] for f in MESSAGE) for r in rows], MESSAGE).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    return str(tmp_path)


def rereads(result) -> bool:
    return any("sensor_messages" in file for file in result.inputFiles())


@pytest.mark.parametrize("busy", [1, 1000])
def test_clock_offsets_parse_messages_once(spark, folder, busy, monkeypatch):
    usual = messages.lower_median
    monkeypatch.setattr(messages, "HOT_GROUP_ROWS", busy)
    monkeypatch.setattr(messages, "lower_median", lambda *a: usual(*a, hot_rows=busy))
    found = messages.device_clock_offset(spark, folder)
    arrival = int(START.timestamp() * 1000)
    assert {r.urn: (r.n, arrival - r.median_delay - 1_741_000_000_000) for r in found.collect()} == {"p:gw/noise": (3, 8), "p:gw/co2": (1, 6)}
    assert not rereads(found)


def test_places_parse_messages_once(spark, folder):
    found = devices.place_conditions(spark, folder)
    row = found.first()
    assert (row.place, row.devices, row.readings, row.noise, row.co2, row.power) == ("p", 2, 4, 7.0, 6.0, None)
    assert not rereads(found)


def test_listeners_read_small_splits_and_keep_nothing_in_memory(spark, folder, tmp_path):
    seen = []

    def publish(batch, batch_id):
        seen.append((batch.sparkSession.conf.get(SPLIT), batch.storageLevel.useMemory, batch.count()))

    before = spark.conf.get(SPLIT)
    out = str(tmp_path / "out")
    jobs.await_all(jobs.start_listen(spark, f"{folder}/sensor_messages.parquet", f"{out}/rows", f"{out}/printed", f"{out}/cp", publisher=publish))
    assert seen == [("32m", False, 4)] and spark.conf.get(SPLIT) == before


def test_windows_look_up_redeliveries_once(spark, folder, tmp_path, monkeypatch):
    kept, quarantine = [], jobs.P.quarantine_messages

    def watch(rows):
        files = rows.inputFiles()
        kept.append(len(files) > 0 and all("/deliveries/" in file for file in files))
        return quarantine(rows)

    monkeypatch.setattr(jobs.P, "quarantine_messages", watch)
    out = str(tmp_path / "out")
    jobs.await_all(jobs.start_window_average(spark, f"{folder}/sensor_messages.parquet", f"{out}/rows", f"{out}/cp", dedupe=True))
    assert kept == [True]
