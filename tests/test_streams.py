"""Streaming jobs: replayed micro-batches, late and repeated messages, restarts, sinks."""

import os
import time

import pytest
from pyspark.sql import functions as F

from gaugeline.plans import archive, messages, streams
from gaugeline.schema import MESSAGE
from gaugeline.session import scratch_dir
from gaugeline.streaming import jobs as J
from gaugeline.streaming.sinks import FilePublisher, latest_per_key, read_batches

T0 = 1704067200000


def _key(v):
    """Hashable form of a row value in which NaN equals NaN."""
    if isinstance(v, float) and v != v:
        return "nan"
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return v

# One device, messages in micro-batches: on-time, a boundary reading, a redelivery,
# a late reading and a zeroed clock (all made up for the test).
BATCHES = [
    [(1, "m1", 10.0, T0 + 10000), (2, "m2", 20.0, T0 + 20000)],
    [(3, "m3", 7.0, T0 + 600000)],
    [(4, "m4", 9.0, T0 + 610000), (5, "m3", 7.0, T0 + 600000)],
    [(6, "m6", 40.0, T0 + 5000), (7, "m7", 1.0, 0)],
]


def _land(spark, folder, batch_index):
    import datetime as dt

    rows = [
        (seq, "q", cid, False, f"u,{v},{ts}", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seq))
        for seq, cid, v, ts in BATCHES[batch_index]
    ]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("overwrite").parquet(f"{folder}/b{batch_index}")
    time.sleep(1.1)  # files are replayed in modification order


def _run_event_average(spark, root, source, **kw):
    J.await_all(J.start_window_average(spark, source, f"{root}/res", f"{root}/cp", **kw))
    latest = latest_per_key(spark, f"{root}/res/revisions", ["urn", "window_start"])
    current = {r.ts_ms: (r.value, r.n) for r in J.current_windows(spark, f"{root}/res").collect()}
    got = {r.ts_ms: (r.value, r.n) for r in latest.collect()}
    assert got == current
    return got


def test_only_open_windows_are_remembered(spark, tmp_path):
    """Many small batches with a short lateness, stopped and resumed on the way: the state holds open windows alone."""
    import datetime as dt
    import random

    from gaugeline.operators.fold import pairwise_average
    from gaugeline.operators.lateness import label_lateness
    from gaugeline.streaming import incremental as I

    src, root, rng = str(tmp_path / "src"), str(tmp_path / "job"), random.Random(4)
    hour, n = 3_600_000, 12
    rows = [(20 * b + i, f"d{i % 3}", float(rng.randint(0, 99)), T0 + b * 2 * hour + rng.randint(-2 * hour, hour))
            for b in range(n) for i in range(20)]
    spec = I.WindowSpec("pairwise", 300_000, hour)
    readings = spark.createDataFrame(rows, "seq long, urn string, value double, ts_ms long").cache()
    sizes, final, revised = [], {}, {}
    for b in range(n):
        if b in (0, 5):  # a restart remembers what is on disk
            state = I.window_state(spec, root)
        batch = readings.where(F.col("seq").between(20 * b, 20 * b + 19))
        changed, closed = I.merge_batch(batch, b, spec, state)
        revised |= {(r.urn, r.window_start): (r.value, r.n) for r in changed.collect()}
        done = {(r.urn, r.window_start): (r.value, r.n) for r in closed.collect()}
        assert not done.keys() & final.keys()
        final |= done
        sizes.append(state.open_windows(spark, b).count())
    top = max(r[3] for r in rows)
    counted = label_lateness(readings, lateness_ms=hour).where(F.col("status") != "dropped")
    counted = counted.withColumn("w", F.col("ts_ms") - F.pmod("ts_ms", F.lit(300_000)))
    whole = {(r.urn, r.w): (r.value, r.n) for r in pairwise_average(counted, ["urn", "w"]).collect()}
    assert revised == whole
    assert final == {k: v for k, v in whole.items() if k[1] <= top - hour - 300_000 + 1}
    assert sizes[-1] == len(whole) - len(final) and max(sizes) <= 60
    kept = [d for d in os.listdir(f"{root}/rows") if any("day=" in x for x in os.listdir(f"{root}/rows/{d}"))]
    assert len(kept) <= 5  # the last two batches, and two from before the restart


def _source_glob(folder):
    return f"{folder}/b*"


def test_late_reading_revises_its_window_and_restart_resumes(spark, tmp_path):
    src = str(tmp_path / "src")
    root = str(tmp_path / "job")
    for i in range(2):
        _land(spark, src, i)
    first = _run_event_average(spark, root, _source_glob(src))
    assert first[T0] == (15.0, 2) and first[T0 + 600000] == (7.0, 1)
    for i in range(2, 4):
        _land(spark, src, i)
    final = _run_event_average(spark, root, _source_glob(src))
    assert final[T0] == (27.5, 3)
    assert final[T0 + 600000] == (7.5, 3)


@pytest.mark.parametrize("files", [None, 1])
def test_mean_ignores_readings_past_the_lateness(spark, tmp_path, files):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    for i in range(4):
        _land(spark, src, i)
    J.await_all(J.start_window_average(spark, _source_glob(src), f"{root}/res", f"{root}/cp", kind="mean",
                                       lateness_ms=60_000, files_per_trigger=files))
    got = {r.ts_ms: (r.value, r.n) for r in J.current_windows(spark, f"{root}/res").collect()}
    assert got == {T0: (15.0, 2), T0 + 600000: ((7.0 + 9.0 + 7.0) / 3, 3)}


def test_dedupe_stage_removes_the_redelivery(spark, tmp_path):
    src = str(tmp_path / "src")
    root = str(tmp_path / "job")
    for i in range(4):
        _land(spark, src, i)
    J.await_all(J.start_dedupe(spark, _source_glob(src), f"{root}/deduped", f"{root}/cp-d"))
    kept = sorted(r.seq for r in spark.read.parquet(f"{root}/deduped").collect())
    assert kept == [1, 2, 3, 4, 6, 7]
    final = _run_event_average(spark, root + "-after", f"{root}/deduped/*")
    assert final[T0] == (27.5, 3) and final[T0 + 600000] == (8.0, 2)


def test_a_batch_looks_up_only_its_own_ids(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    schema = "seq long, queue string, correlation_id string, redelivered boolean, payload string, arrival_time timestamp"
    for batch, ids in enumerate(([f"old{i}" for i in range(500)], ["new", "old7", "new"])):
        rows = [(1000 * batch + i, "q", name, False, "a,1,1", None) for i, name in enumerate(ids)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        query = J.start_dedupe(spark, src, f"{root}/deduped", f"{root}/cp")
        query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert (state["numRowsUpdated"], state["numRowsTotal"]) == (2, 501)
    assert [r.seq for r in spark.read.parquet(f"{root}/deduped/batch_id=1").collect()] == [1000]


def test_dedupe_inside_the_window_job_across_batches(spark, tmp_path):
    src = str(tmp_path / "src")
    root = str(tmp_path / "job")
    for i in range(3):
        _land(spark, src, i)
    _run_event_average(spark, root, _source_glob(src), dedupe=True)
    _land(spark, src, 3)
    final = _run_event_average(spark, root, _source_glob(src), dedupe=True)
    assert final[T0] == (27.5, 3) and final[T0 + 600000] == (8.0, 2)
    assert 0 not in final  # the zeroed clock is beyond the lateness once present-day data is seen


def test_stream_matches_batch_on_the_table(spark, small):
    got = streams.event_window_average(spark, small)
    readings = messages._readings(spark, small, keep=("seq",))
    from gaugeline.operators.fold import pairwise_average
    from gaugeline.functions.timefns import floor_to

    from gaugeline.operators.lateness import label_lateness

    counted = label_lateness(readings).where(F.col("status") != "dropped")
    batch = pairwise_average(counted.withColumn("w", floor_to("ts_ms", 300000)), ["urn", "w"])
    left = {(r.urn, r.ts_ms): _key((r.value, r.n)) for r in got.collect()}
    right = {(r.urn, r.w): _key((r.value, r.n)) for r in batch.collect()}
    assert left == right


def test_running_average_ends_on_the_batch_fold(spark, small):
    run = streams.running_pairwise_average(spark, small)
    last = run.groupBy("urn", "window_start").agg(F.max_by("running", "seq").alias("v"), F.max("k").alias("k"))
    batch = archive.pairwise_average  # the same operator the batch jobs use
    readings = messages._readings(spark, small, keep=("seq",))
    from gaugeline.functions.timefns import floor_to

    ref = batch(readings.withColumn("window_start", floor_to("ts_ms", 300000)), ["urn", "window_start"])
    a = {(r.urn, r.window_start): _key((r.v, r.k)) for r in last.collect()}
    b = {(r.urn, r.window_start): _key((r.value, r.n)) for r in ref.collect()}
    assert a == b
    assert run.count() == readings.count()


def test_final_rows_once_windows_close(spark, tmp_path):
    src = str(tmp_path / "src")
    root = str(tmp_path / "job")
    for i in range(4):
        _land(spark, src, i)
    J.await_all(J.start_final_average(spark, _source_glob(src), root, f"{root}/cp", lateness_ms=60_000, trigger=None))
    final = {r.ts_ms: (r.value, r.n) for r in spark.read.parquet(f"{root}/final").collect()}
    # all four files arrive in one batch: the late reading and the zeroed clock are dropped by the
    # per-reading watermark, the first window closes, the window at T0+600000 stays open
    assert final == {T0: (15.0, 2)}


def test_landing_round_trip(spark, small):
    landed = streams.message_landing(spark, small).drop("arrival_day")
    original = spark.read.parquet(os.path.join(small, "sensor_messages.parquet"))
    assert landed.exceptAll(original).count() == 0 and original.exceptAll(landed).count() == 0


def test_publisher_required(spark, small, tmp_path):
    with pytest.raises(ValueError):
        J.start_window_average(spark, streams._source(small), str(tmp_path / "r"), str(tmp_path / "cp"),
                               require_sink=True)


def test_published_bodies(spark, small):
    out = streams.window_etl_int_mean_publish(spark, small)
    for r in out.limit(50).collect():
        text = bytes(r.body).decode("utf-8")
        urn, value, ts = text.rsplit(",", 2)
        assert urn == r.urn and int(ts) == r.ts_ms and value.endswith(".000000") or value in ("NaN",)
        assert r.exchange == r.routing_key == "window-results"


def test_latest_reading_table(spark, small):
    got = {r.urn: r for r in streams.device_latest_reading(spark, small).collect()}
    readings = messages._readings(spark, small, keep=("seq",))
    best = readings.groupBy("urn").agg(F.max(F.struct("ts_ms", "seq", "value")).alias("b"), F.count(F.lit(1)).alias("n"))
    for r in best.collect():
        g = got[r.urn]
        assert (g.ts_ms, g.seq, g.readings) == (r.b.ts_ms, r.b.seq, r.n)


@pytest.fixture(scope="module")
def split_messages(spark, small, tmp_path_factory):
    """The small message table cut into four files by arrival order, written oldest first."""
    folder = str(tmp_path_factory.mktemp("split"))
    df = spark.read.parquet(os.path.join(small, "sensor_messages.parquet"))
    bounds = df.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    edges = [None] + bounds + [None]
    for i in range(4):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
        time.sleep(1.1)
    return f"{folder}/part*"


def test_event_average_does_not_depend_on_batch_boundaries(spark, small, split_messages, tmp_path):
    one = streams.event_window_average(spark, small)
    root = str(tmp_path / "four")
    J.await_all(J.start_window_average(spark, split_messages, f"{root}/res", f"{root}/cp", files_per_trigger=1))
    four = latest_per_key(spark, f"{root}/res/revisions", ["urn", "window_start"])
    assert read_batches(spark, f"{root}/res/revisions").select("batch_id").distinct().count() == 4
    a = {(r.urn, r.ts_ms): _key((r.value, r.n)) for r in one.collect()}
    b = {(r.urn, r.ts_ms): _key((r.value, r.n)) for r in four.collect()}
    assert a == b


def test_running_average_does_not_depend_on_batch_boundaries(spark, small, split_messages, tmp_path):
    one = {r.seq: _key((r.k, r.running)) for r in streams.running_pairwise_average(spark, small).collect()}
    root = str(tmp_path / "four")
    J.await_all(J.start_running_average(spark, split_messages, f"{root}/res", f"{root}/cp", files_per_trigger=1))
    four = {r.seq: _key((r.k, r.running)) for r in read_batches(spark, f"{root}/res/rows").collect()}
    assert one == four


def test_latest_reading_does_not_depend_on_batch_boundaries(spark, small, split_messages, tmp_path):
    one = {r.urn: _key(tuple(r)) for r in streams.device_latest_reading(spark, small).collect()}
    root = str(tmp_path / "four")
    J.await_all(J.start_latest_reading(spark, split_messages, f"{root}/devices", f"{root}/cp", files_per_trigger=1))
    snap = J.latest_snapshot(spark, f"{root}/devices").select("urn", "seq", "ts_ms", "value", "readings")
    four = {r.urn: _key(tuple(r)) for r in snap.collect()}
    assert one == four


def test_csv_files_load_once_with_line_numbers(spark, tmp_path):
    # two made-up export files; the second arrives after a restart
    src = tmp_path / "csv"
    src.mkdir()
    (src / "a.csv").write_bytes("\ufeffurn,timestamp,value\r\nu,1704067200000,1.5\r\n\r\nu,x,2\r\n".encode("utf-8"))
    root = str(tmp_path / "job")
    J.await_all(J.start_csv_ingest(spark, str(src), root, f"{root}/cp"))
    time.sleep(1.1)
    (src / "b.csv").write_text("v,1704067260000,3e0\nv,1704067260001,NaN")
    J.await_all(J.start_csv_ingest(spark, str(src), root, f"{root}/cp"))
    good = sorted((os.path.basename(r.file_name), r.line_no, r.urn, r.value) for r in read_batches(spark, f"{root}/readings").collect())
    bad = sorted((os.path.basename(r.file_name), r.line_no) for r in read_batches(spark, f"{root}/quarantine").collect())
    assert [g[:3] for g in good] == [("a.csv", 2, "u"), ("b.csv", 1, "v"), ("b.csv", 2, "v")]
    assert bad == [("a.csv", 1), ("a.csv", 4)]


def test_lines_of_large_files_are_numbered_across_blocks(spark, tmp_path):
    src, root = tmp_path / "csv", str(tmp_path / "job")
    src.mkdir()
    for name, n in (("a.csv", 3000), ("b.csv", 1), ("c.csv", 700)):
        (src / name).write_text("".join(f"{name}-{'x' * (i % 50)},{i + 1},1\n" for i in range(n)))
    (src / "empty.csv").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        J.await_all(J.start_csv_ingest(spark, str(src), root, f"{root}/cp"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = read_batches(spark, f"{root}/readings").collect()
    assert len(rows) == 3701 and all(r.line_no == r.ts_ms and r.urn.startswith(os.path.basename(r.file_name)) for r in rows)


def test_listen_and_landing_resume_without_loss_or_duplicates(spark, tmp_path):
    src = str(tmp_path / "src")
    root = str(tmp_path / "job")
    for i in range(2):
        _land(spark, src, i)

    def run():
        J.await_all(
            J.start_listen(spark, _source_glob(src), f"{root}/readings", f"{root}/printed", f"{root}/cp-listen"),
            J.start_landing(spark, _source_glob(src), f"{root}/raw", f"{root}/cp-land"),
        )

    run()
    for i in range(2, 4):
        _land(spark, src, i)
    run()
    run()  # nothing new: a third start adds nothing
    seqs = sorted(r.seq for r in read_batches(spark, f"{root}/readings").collect())
    assert seqs == [1, 2, 3, 4, 5, 6, 7]
    landed = sorted(r.seq for r in spark.read.parquet(f"{root}/raw").collect())
    assert landed == [1, 2, 3, 4, 5, 6, 7]
    printed = spark.read.text(f"{root}/printed").count()
    assert printed == 7


def test_final_rows_do_not_depend_on_batch_boundaries(spark, small, split_messages, tmp_path):
    one = {(r.urn, r.ts_ms): _key((r.value, r.n)) for r in streams.event_window_average_append(spark, small).collect()}
    root = str(tmp_path / "four")
    src = split_messages
    query = J.start_final_average(spark, src, f"{root}/res", f"{root}/cp", lateness_ms=5_400_000, files_per_trigger=1)
    J.await_all(query)
    four = {(r.urn, r.ts_ms): _key((r.value, r.n)) for r in read_batches(spark, f"{root}/res/final").collect()}
    assert read_batches(spark, f"{root}/res/final").select("batch_id").distinct().count() > 1
    assert one == four
