"""Round-trip laws between the text formats and the parser, on generated readings."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.functions.text import message_body
from gaugeline.operators import parse as P

urns = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), max_size=20)
values = st.floats(allow_nan=True, allow_infinity=True, width=64)
small_values = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False)
times = st.integers(min_value=-(2**63), max_value=2**63 - 1)

SCHEMA = "seq long, queue string, correlation_id string, redelivered boolean, payload string, arrival_time timestamp"


def _java_repr(v: float) -> str:
    """Shortest round-trip text of a double in the message format's spelling."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(v)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(urns, values, times), min_size=1, max_size=40))
def test_printing_and_reparsing_gives_the_same_reading(spark, readings):
    rows = []
    for i, (u, v, t) in enumerate(readings):
        if u.strip(",") == "" and u != "":
            continue
        rows.append((i, "q", None, False, f"{u},{_java_repr(v)},{t}", None))
    if not rows:
        return
    got = {r.seq: r for r in P.parse_messages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (u, v, t) in enumerate(readings):
        if i not in got:
            continue
        r = got[i]
        assert r.parse_error is None and r.urn == u and r.ts_ms == t
        assert (math.isnan(v) and math.isnan(r.value)) or r.value == v


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(urns, small_values, times), min_size=1, max_size=40))
def test_encoded_messages_parse_back_within_half_a_millionth(spark, readings):
    df = spark.createDataFrame([(i, u, v, t) for i, (u, v, t) in enumerate(readings)], "seq long, urn string, value double, ts_ms long")
    bodies = df.select("seq", message_body("urn", "value", "ts_ms").alias("payload"))
    msgs = bodies.select("seq", F.lit("q").alias("queue"), F.lit(None).cast("string").alias("correlation_id"),
                         F.lit(False).alias("redelivered"), "payload", F.lit(None).cast("timestamp").alias("arrival_time"))
    got = {r.seq: r for r in P.parse_messages(msgs).collect()}
    for i, (u, v, t) in enumerate(readings):
        r = got[i]
        assert r.urn == u and r.ts_ms == t
        assert abs(r.value - v) <= 5e-7 + 1e-15 * abs(v)
