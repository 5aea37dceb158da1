"""Working days and line numbers against plain models."""

import datetime as dt
import random

from tidemark.plans.taxi import number_lines
from tidemark.plans.taxi_days import taxi_days

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 5, 1, tzinfo=UTC)


def test_days_of_random_overlapping_rides(spark):
    draw = random.Random(6)
    trips = []
    for ride in range(120):
        start = T0 + dt.timedelta(minutes=draw.randrange(4 * 1440))
        took = draw.choice([-5, 0, 7, 45, 600, 3000])
        trips.append((ride, draw.choice(["A", "A", "B", None]), start, start + dt.timedelta(minutes=took)))
    fares = [(ride, draw.choice([None, "7.25", "0.10"])) for ride in range(0, 150, 2)]
    minutes, rides, takings = {}, {}, {}
    totals = {r: float(t) for r, t in fares if t}
    for ride, taxi, start, end in trips:
        if end > start:
            key = taxi, start.date()
            rides[key] = rides.get(key, 0) + 1
            takings[key] = takings.get(key, 0) + totals.get(ride, 0)
            while start < end:
                minutes.setdefault((taxi, start.date()), set()).add(start)
                start += dt.timedelta(minutes=1)
    want = {k: (rides.get(k, 0), 60_000 * len(v), round(takings.get(k, 0), 2)) for k, v in minutes.items()}
    found = taxi_days(
        spark.createDataFrame(trips, "ride_id long, taxi_id string, pickup timestamp, dropoff timestamp"),
        spark.createDataFrame(fares, "ride_id long, total string").selectExpr("ride_id", "CAST(total AS decimal(10,2)) total"),
    )
    assert {(r["taxi_id"], r["day"]): (r["rides"], r["occupied_ms"], float(r["takings"])) for r in found.collect()} == want


def test_line_numbers_with_gaps_repeats_and_any_split(spark):
    spots = [(p, n) for p in ("b.csv", "a.csv", "é.csv") for n in range(1, 60)]
    odd = [s for s in spots if s not in {("a.csv", 3), ("b.csv", 40)}] + [("a.csv", 9), (None, 1), ("é.csv", None)]
    for lines in (spots, odd):
        order = sorted(lines, key=lambda s: (s[0] is not None, (s[0] or "").encode(), s[1] is not None, s[1] or 0))
        for parts, most_sent in ((1, 100), (5, 0)):
            raw = spark.createDataFrame([(*s, "text") for s in lines], "path string, line_no long, line string").repartition(parts)
            found = sorted(number_lines(raw, "n", 25, most_sent).collect(), key=lambda r: r["n"])
            assert [r["n"] for r in found] == list(range(1, len(lines) + 1))
            assert [(r["path"], r["line_no"]) for r in found] == order
