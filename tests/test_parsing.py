"""Message and CSV parsing rules, row by row."""

import math

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import parse as P

# Payloads and the reading each gives (None marks a message with too few fields).
MESSAGE_CASES = [
    ("a,21.5,1000", ("a", 21.5, 1000)),
    ("a,abc,1000", ("a", 0.0, 1000)),
    ("a,,1000", ("a", 0.0, 1000)),
    ("a,21.5,xyz", ("a", 21.5, 0)),
    ("a,21.5,1000.0", ("a", 21.5, 0)),
    ("a, 21.5 , 1000", ("a", 21.5, 0)),
    ("a,21.5,1000\n", ("a", 21.5, 0)),
    ("a,1e3,+1000", ("a", 1000.0, 1000)),
    ("a,1.5d,-1", ("a", 1.5, -1)),
    ("a,NaN,1000", ("a", float("nan"), 1000)),
    ("a,-Infinity,1000", ("a", float("-inf"), 1000)),
    ("a,nan,1000", ("a", 0.0, 1000)),
    ("a,inf,1000", ("a", 0.0, 1000)),
    ("a,1,9223372036854775808", ("a", 1.0, 0)),
    ("a,1,1000,extra", ("a", 1.0, 1000)),
    ("a,1,,x", ("a", 1.0, 0)),
    (",1,1000", ("", 1.0, 1000)),
    ("a,21,500000,1000", ("a", 21.0, 500000)),
    ("a,1,", None),
    ("a,1", None),
    ("", None),
    ("PING", None),
    (",,,", None),
    (" A ,2.5f,7", (" A ", 2.5, 7)),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "q", None, False, p, None) for i, (p, _) in enumerate(MESSAGE_CASES)]
    df = spark.createDataFrame(rows, "seq long, queue string, correlation_id string, redelivered boolean, payload string, arrival_time timestamp")
    return {r.seq: r for r in P.parse_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(MESSAGE_CASES)))
def test_message_rule(parsed, i):
    payload, expected = MESSAGE_CASES[i]
    row = parsed[i]
    if expected is None:
        assert row.parse_error == "too_few_fields" and row.urn is None and row.value is None
    else:
        assert row.parse_error is None
        assert (row.urn, row.ts_ms) == (expected[0], expected[2])
        assert _same(row.value, expected[1]), (payload, row.value)


def test_quarantine_and_parsed_partition_the_messages(spark):
    rows = [(i, "q", None, False, p, None) for i, (p, _) in enumerate(MESSAGE_CASES)]
    df = spark.createDataFrame(rows, "seq long, queue string, correlation_id string, redelivered boolean, payload string, arrival_time timestamp")
    bad = {r.seq for r in P.quarantine_messages(df).collect()}
    good = {r.seq for r in P.parsed_readings(df).collect()}
    assert bad.isdisjoint(good) and bad | good == set(range(len(MESSAGE_CASES)))
    assert bad == {i for i, (_, e) in enumerate(MESSAGE_CASES) if e is None}


def test_strict_parse_fails_on_a_short_message(spark):
    df = spark.createDataFrame([(1, "a,1,2"), (2, "a,1")], "seq long, payload string")
    with pytest.raises(Exception, match="fewer than three fields"):
        P.fail_on_short_messages(df).collect()


def test_strict_parse_passes_good_messages(spark):
    df = spark.createDataFrame([(1, "a,1,2"), (2, "b,x,3")], "seq long, payload string")
    got = sorted(tuple(r) for r in P.fail_on_short_messages(df).collect())
    assert got == [(1, "a", 1.0, 2), (2, "b", 0.0, 3)]


# CSV lines (made up for the test, with the kinds of damage manual uploads carry).
CSV_CASES = [
    ("\ufeffurn,timestamp,value", "bad"),
    ("a,1704067200000,10.0", "good"),
    ('"a",1704067200000,1e1', "good"),
    ("a,1704067200000,10.0\r", "good"),
    ("", "empty"),
    ("\r", "empty"),
    ("a,1704067200000,n/a", "bad"),
    ("a,2024-01-01T00:00:00Z,1.0", "bad"),
    ("a,1704067200000,1,5", "good"),
    ("a,1704067200000,1.0,checked", "good"),
    ("a,1704067200000", "bad"),
    ("a,1704067200000,NaN", "good"),
    ("a, 1704067200000,1", "bad"),
    ("a,1704067200000,", "bad"),
]


def test_csv_line_classes(spark):
    rows = [("f.csv", i + 1, line) for i, (line, _) in enumerate(CSV_CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    states = {r.line_no: r._state for r in P.with_csv_fields(df).collect()}
    assert [states[i + 1] for i in range(len(CSV_CASES))] == [s for _, s in CSV_CASES]
    good = {r.line_no: r for r in P.ingest_csv_lines(df).collect()}
    assert good[3].urn == '"a"' and good[3].value == 10.0
    assert good[9].value == 1.0  # a decimal comma shifts the fraction into a fourth field
    bad = {r.line_no: r.line for r in P.quarantine_csv_lines(df).collect()}
    assert bad[1] == "\ufeffurn,timestamp,value"


def test_csv_strict_fails(spark):
    df = spark.createDataFrame([("f.csv", 1, "a,1,2"), ("f.csv", 2, "d,4000")], "file_name string, line_no int, line string")
    with pytest.raises(Exception, match="malformed CSV line: f.csv:2"):
        P.fail_on_bad_csv_lines(df).collect()
