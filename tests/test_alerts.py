"""Ride alerts over several batches: raised by the clock, withdrawn by late ENDs."""

import random

from tests.tables import ingest, ts_ms
from tidemark.sources.tables import TABLE_SCHEMAS
from tidemark.streaming import alerts
from tidemark.streaming.alerts import replay_ride_alerts

MINUTE = 60_000


def rides(rows):
    """Made-up events as (ride, kind, minute), arriving in this order."""
    return [(ride, kind, ts_ms(minute * MINUTE), f"T{ride}", None, ingest(i)) for i, (ride, kind, minute) in enumerate(rows)]


def changes(spark, rows, slices):
    found = replay_ride_alerts(spark.createDataFrame(rows, TABLE_SCHEMAS["ride_event"]), ("ingest_time",), slices).collect()
    return sorted((r["ride_id"], r["is_add"]) for r in found)


def test_a_late_end_withdraws_an_alert_and_a_repeated_start_does_not_bring_it_back(spark):
    rows = rides([
        (1, "START", 0), (2, "START", 0), (3, "START", 10), (4, "END", 5), (5, "start", 0),
        (6, "START", 200),  # moves the clock past the due times of 1, 2 and 3
        (1, "END", 120), (2, "END", 121), (1, "START", 0),
        (4, "START", 20), (7, "START", 260), (7, "END", 250),
    ])
    # Ride 1 ended in time, ride 2 a minute late; ride 6 is open at the end.
    assert changes(spark, rows, len(rows)) == [(1, False), (1, True), (2, True), (3, True), (6, True)]
    assert changes(spark, rows, 1) == [(2, True), (3, True), (6, True)]


def test_arrival_order_and_batches_change_no_remaining_alert(spark):
    draw = random.Random(8)
    times = {ride: (draw.randrange(500), draw.choice([None, -5, 30, 120, 121, 300])) for ride in range(40)}
    events = [(ride, "START", start) for ride, (start, _) in times.items()]
    events += [(ride, "END", start + took) for ride, (start, took) in times.items() if took is not None]
    want = sorted(ride for ride, (_, took) in times.items() if took is None or took > 120)
    for slices in (2, 4):
        draw.shuffle(events)
        found = changes(spark, rides(events + events[:10]), slices)
        assert sorted(r for r, add in found if add and (r, False) not in found) == want


def test_an_end_that_comes_days_later_withdraws_its_alert(spark):
    day = 1_440
    rows = rides([(1, "START", 0), (2, "START", day), (3, "START", 3 * day), (2, "END", day + 60), (4, "START", 5 * day), (1, "END", 90)])
    assert changes(spark, rows, len(rows)) == [(1, False), (1, True), (2, False), (2, True), (3, True), (4, True)]


def test_trip_lines_are_parsed_once_before_their_events_are_replayed(spark, tmp_path, monkeypatch):
    # Made-up trips of three hours and of ten minutes, and a line that isn't valid.
    trips = [("T1", "03:00:00"), ("T2", "00:10:00"), ("T3", "soon")]
    lines = [("rides.csv", i, f"{taxi},D,V,1,,2024-03-04 00:00:00,2024-03-04 {end},1,9,1.0,-73.9,40.7,-73.9,40.7\r") for i, (taxi, end) in enumerate(trips, 1)]
    spark.createDataFrame(lines, TABLE_SCHEMAS["ride_csv"]).write.parquet(f"{tmp_path}/ride_csv.parquet")
    read = []

    def replay(events, *args, **options):
        read.extend(events.inputFiles())
        return replay_ride_alerts(events, *args, **options)

    monkeypatch.setattr(alerts, "replay_ride_alerts", replay)
    assert [(r["ride_id"], r["taxi_id"]) for r in alerts.long_rides_stream(spark, str(tmp_path)).collect()] == [(1, "T1")]
    assert read and not [x for x in read if "ride_csv" in x]
