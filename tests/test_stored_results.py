"""Streams that keep stored results right: late rows, repeated lines, batches run again."""

import pandas as pd

from tests.tables import ingest
from tidemark.sources.tables import TABLE_SCHEMAS
from tidemark.streaming.click_store import ClickEventStore
from tidemark.streaming.windows import WindowFunctionStream, most_viewed

ROWS = "region string, page string, t long"
T0 = 1_900_000_000_000  # made up, on a full window


def batches(spark, tmp_path, fn, schema, parts):
    rows = [spark.createDataFrame(part, ROWS) for part in parts]
    job = WindowFunctionStream(spark, str(tmp_path / "job"), rows[0].schema, ["region"], "t", 1000, ["page"], fn, schema)
    for number, part in enumerate(rows):
        job.process(part, number)
        job.process(part, number)  # as after a failure
        yield sorted(tuple(r) for r in job.current().collect())


def test_a_late_row_corrects_a_ranking_and_other_windows_stay(spark, tmp_path):
    parts = [
        [("a", "/x", T0), ("a", "/x", T0), ("a", "/y", T0 + 999), ("b", "/z", T0), ("a", "/x", T0 + 1000), ("a", "/x", None)],
        [("a", "/y", T0), ("a", "/y", T0 + 5)],
    ]
    first, second = batches(spark, tmp_path, most_viewed(1), "rank int, page string, views long", parts)
    assert first == [("a", T0, 1, "/x", 2), ("a", T0 + 1000, 1, "/x", 1), ("b", T0, 1, "/z", 1)]
    assert second == [("a", T0, 1, "/y", 3), ("a", T0 + 1000, 1, "/x", 1), ("b", T0, 1, "/z", 1)]


def test_caller_code_may_return_no_rows_or_many(spark, tmp_path):
    def rare(frame):
        return pd.DataFrame({"page": frame.loc[frame["n"] == 1, "page"].to_numpy()}, dtype="object")

    found = list(batches(spark, tmp_path, rare, "page string", [[("a", "/x", T0), ("a", "/y", T0)], [("a", "/x", T0)], [("a", "/y", T0)]]))
    assert found == [[("a", T0, "/x"), ("a", T0, "/y")], [("a", T0, "/y")], []]


def test_lines_delivered_again_change_nothing(spark, tmp_path):
    day = 86_400_000
    # Made-up lines: the first event comes three times, in two forms.
    lines = [f"{T0}\ta\tid-1\tOPEN", f"{T0}| A |id-1|open\r", f"{T0 + day}\tb\tid-1\tOPEN", "x\ta\tid\tOPEN", "", f"{T0}\ta\tid-1", "253402300800000|a|b|C"]
    store = ClickEventStore(spark, str(tmp_path / "store"))
    rows = lambda first: [(first + i, ingest(i), line) for i, line in enumerate(lines)]
    for number, part in enumerate([rows(10), rows(50), rows(90)]):
        for _ in range(2):
            store.process(spark.createDataFrame(part, TABLE_SCHEMAS["click_lines"]), number)
        found = sorted((r["first_offset"], r["ts"], r["channel"], r["behavior"]) for r in store.events().collect())
        assert found == [(10, T0, "a", "OPEN"), (12, T0 + day, "b", "OPEN")]
        assert store.quarantined().count() == 4 * (number + 1)


def test_click_jobs_survive_every_time_that_counts_as_valid(spark):
    from tests.tables import write_tables
    from tidemark.plans import clicks, keyed
    from tidemark.streaming import behavior

    # Made up: a time in microseconds, the ends of the valid range, and what lies beyond them.
    times = [1_900_000_000_000_000, clicks.LAST_MILLIS, -clicks.LAST_MILLIS, clicks.LAST_MILLIS + 1, 2**63 - 1, 5]
    lines = [(i, ingest(i), f"{t}\ta\tid-{i}\tOPEN") for i, t in enumerate(times)]
    base = write_tables(spark, {"click_lines": lines, "keyed_event": []})
    assert clicks.parse_click_lines(spark, base).where("valid").count() == 4
    assert clicks.behavior_window_pair_counts(spark, base).count() == 4
    assert keyed.per_window_custom_function(spark, base).count() == 4
    kept = clicks.channel_behavior_counts(spark, base).count()
    assert kept == 2 == behavior.channel_behavior_counts_stream(spark, base).count()
