"""Visits and visitors online against plain models of random views."""

import random
from collections import Counter

from tests.tables import ts_ms
from tidemark.operators.sessions import sessionize
from tidemark.plans.visitors import funnel, paths, peaks

GAP = 40
VIEWS = "access_id long, user_id string, access_time long, page_url string"


def random_views(seed):
    draw = random.Random(seed)
    urls = ["https://x.test/p/1", "https://x.test/cart?a=/b/c", "https://x.test", "", "https://x.test/P/2/3"]
    rows = [(i, draw.choice("AAAB"), draw.randrange(-300, 3000), draw.choice(urls)) for i in range(150)]
    odd = [(900, None, 5, urls[0]), (901, "C", None, urls[0]), (902, "C", 5, None)]
    return rows, rows + rows[::7] + odd


def test_paths_of_random_visits(spark):
    rows, stored = random_views(3)
    steps, users = Counter(), {}
    for user in "AB":
        last = None
        for _, _, time, url in sorted((r for r in rows if r[1] == user), key=lambda r: (r[2], r[0])):
            section = "/" + (url.split("?")[0].split("/") + [""] * 4)[3]
            taken = [("(entry)", section)] if last is None else [(last[1], section)]
            if last and time - last[0] > GAP:
                taken = [(last[1], "(exit)"), ("(entry)", section)]
            last = time, section
            for step in taken:
                steps[step] += 1
                users.setdefault(step, set()).add(user)
        steps[last[1], "(exit)"] += 1
        users.setdefault((last[1], "(exit)"), set()).add(user)
    for chunk in (7, 10_000):
        found = paths(spark.createDataFrame(stored, VIEWS).repartition(3), GAP, chunk).collect()
        assert {(r["from_section"], r["to_section"]): (r["steps"], r["visitors"]) for r in found} == {k: (n, len(users[k])) for k, n in steps.items()}


def test_peaks_of_random_sessions(spark):
    draw, hour = random.Random(8), 3_600_000
    minutes = [(m := draw.randrange(600), m + draw.choice([1, 5, 60, 200])) for _ in range(40)]
    online = Counter(m for start, end in minutes for m in range(start, end))
    want = {}
    for minute in sorted(online):
        if online[minute] > want.get(minute // 60, (0,))[0]:
            want[minute // 60] = online[minute], ts_ms(minute * 60_000)
    sessions = spark.createDataFrame([(ts_ms(a * 60_000), ts_ms(b * 60_000)) for a, b in minutes], "session_start timestamp, session_end timestamp")
    found = peaks(sessions).selectExpr(f"unix_millis(win_start) DIV {hour} AS hour", "peak", "unix_millis(peak_time) AS at").collect()
    assert {r["hour"]: (r["peak"], ts_ms(r["at"])) for r in found} == want


def test_no_views(spark):
    none = spark.createDataFrame([], VIEWS)
    assert paths(none).count() == 0
    assert peaks(sessionize(none, "user_id", "access_time", GAP)).count() == 0


def test_funnel_of_random_days(spark):
    draw, day = random.Random(2), 86_400_000
    pages = {"product": "https://x.test/p/4?x=/cart", "cart": "https://x.test/cart", "checkout": "https://x.test/checkout"}
    minutes = lambda: draw.randrange(3) * day + draw.randrange(4) * 60_000 + draw.randrange(4) * 500
    views = [(i, f"U{draw.randrange(12)}", minutes(), draw.choice(list(pages))) for i in range(130)]
    want = {}
    for d in range(3):
        for user in {v[1] for v in views}:
            since = d * day
            for step in pages:
                times = [t for _, u, t, s in views if u == user and s == step and since <= t < (d + 1) * day]
                if not times:
                    break
                since = min(times)
                want[d, step] = want.get((d, step), 0) + 1
    found = funnel(spark.createDataFrame([(i, u, t, pages[s]) for i, u, t, s in views], VIEWS))
    assert {(r["d"], r["step"]): r["visitors"] for r in found.selectExpr("unix_date(day) AS d", "step", "visitors").where("visitors > 0").collect()} == want
