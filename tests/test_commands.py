"""The command line starts the same jobs as the library."""

import pytest

from gaugeline.__main__ import main


@pytest.fixture
def messages(spark, tmp_path):
    schema = "seq long, queue string, correlation_id string, redelivered boolean, payload string, arrival_time timestamp"
    rows = [(1, "q", "i", False, "a,2,1000", None), (2, "q", "i", True, "a,2,1000", None), (3, "q", None, False, "a,4,2000", None), (4, "q", None, False, "bad", None)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "messages"))
    return str(tmp_path / "messages")


def stream(job, source, out, *more):
    return main(["stream", job, "--source", source, "--out", out, "--checkpoint", f"{out}-checkpoint", "--once", *more])


def test_window_results_are_published(spark, messages, tmp_path):
    out = str(tmp_path / "etl")
    with pytest.raises(ValueError, match="publisher"):
        stream("etl-average", messages, out)
    assert stream("etl-average", messages, out, "--publish", "results") == 0
    sent = spark.read.parquet(f"{out}/published").collect()
    assert [(r.exchange, bytes(r.body).decode()) for r in sent] == [("results", "a,3.000000,0")]


def test_redeliveries_and_faulty_messages(spark, messages, tmp_path):
    assert stream("dedupe", messages, str(tmp_path / "first")) == 0
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "first")).collect()) == [1, 3, 4]
    assert stream("quarantine", messages, str(tmp_path / "faulty")) == 0
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "faulty")).collect()] == [4]


def test_profile_prints_the_figures_of_each_slot(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("u,60000,1.5\nu,60001,2.5\n")
    assert main(["profile", str(tmp_path / "a.csv"), "--figures"]) == 0
    printed = capsys.readouterr().out
    assert "devices=1 slots=1 device_slots=1" in printed and '"urn":"u","slot":60000,"n":2,"value":2.0' in printed
