"""How visitors move through the shop, how many are there at once and whether they come back, from page accesses.

All jobs count every row however late it arrived, and repeated rows change nothing.
Rows without a user or an access time are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.access import HOUR, USER_SESSIONS_SQL, user_sessions
from tidemark.sources.tables import load

VISIT_GAP_MS = 1_800_000


def _visits(accesses: DataFrame) -> DataFrame:
    return accesses.where("user_id IS NOT NULL AND access_time IS NOT NULL").withColumn(
        "day", F.to_date(F.timestamp_millis("access_time"))
    )


def _first_since(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Times from ``reached`` on, the earliest one of each visitor and day among them.

    Only the minute that holds ``reached`` is searched row by row; later ones are compared by their
    earliest times.  So a visitor's rows are spread over minutes, or added up before they are joined.
    """
    by_minute = rows.withColumn("minute", F.floor(F.col("access_time") / 60_000))
    since = before.withColumn("minute", F.floor(F.col("reached") / 60_000))
    same = by_minute.join(since, ["user_id", "day", "minute"]).where("access_time >= reached")
    firsts = by_minute.groupBy("user_id", "day", "minute").agg(F.min("access_time").alias("access_time"))
    later = firsts.join(since.withColumnRenamed("minute", "since"), ["user_id", "day"]).where("minute > since")
    return same.select("user_id", "day", "access_time").unionByName(later.select("user_id", "day", "access_time"))


def funnel(accesses: DataFrame) -> DataFrame:
    """Visitors per day who reach a product page, then the cart, then the checkout.

    A step counts from the time at which the visitor reached the step before it on that
    day.  Only the earliest such time is kept per visitor and day.
    """
    visits = _visits(accesses).select("user_id", "day", "access_time", F.substring_index("page_url", "?", 1).alias("page"))
    page = F.col("page")
    steps = {"product": page.contains("/p/"), "cart": page.endswith("/cart"), "checkout": page.endswith("/checkout")}
    counts, before = [], None
    for number, (step, on_step) in enumerate(steps.items(), 1):
        rows = visits.where(on_step)
        if before is not None:
            rows = _first_since(rows, before)
        before = rows.groupBy("user_id", "day").agg(F.min("access_time").alias("reached"))
        counts.append(before.groupBy("day").agg(F.count("*").alias("visitors")).withColumn("step_no", F.lit(number)))
    names = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(s).alias("step")) for i, s in enumerate(steps, 1)])
    days = visits.select("day").distinct().select("day", F.inline(names))
    return days.join(reduce(DataFrame.unionByName, counts), ["day", "step_no"], "left").select(
        "day", "step_no", "step", F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors")
    )


def checkout_funnel(spark: SparkSession, base: str) -> DataFrame:
    """:func:`funnel` of the stored page accesses."""
    return funnel(load(spark, base, "page_access"))


CHECKOUT_FUNNEL_SQL = """
WITH v AS (
  SELECT user_id, CAST(epoch_ms(access_time) AS DATE) AS day, access_time AS t, split_part(page_url, '?', 1) AS page
  FROM page_access WHERE user_id IS NOT NULL AND access_time IS NOT NULL
), a AS (SELECT user_id, day, min(t) AS t FROM v WHERE page LIKE '%/p/%' GROUP BY ALL),
b AS (SELECT user_id, day, min(v.t) AS t FROM v JOIN a USING (user_id, day) WHERE page LIKE '%/cart' AND v.t >= a.t GROUP BY ALL),
c AS (SELECT user_id, day, min(v.t) AS t FROM v JOIN b USING (user_id, day) WHERE page LIKE '%/checkout' AND v.t >= b.t GROUP BY ALL),
d AS (SELECT DISTINCT day FROM v)
SELECT day, 1 AS step_no, 'product' AS step, (SELECT count(*) FROM a WHERE a.day = d.day) AS visitors FROM d
UNION ALL SELECT day, 2, 'cart', (SELECT count(*) FROM b WHERE b.day = d.day) FROM d
UNION ALL SELECT day, 3, 'checkout', (SELECT count(*) FROM c WHERE c.day = d.day) FROM d
"""


def retention(accesses: DataFrame) -> DataFrame:
    """For visitors first seen on ``cohort_day``, how many were seen ``days_later``."""
    seen = _visits(accesses).select("user_id", "day").distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))  # at most one row per day and visitor
    cohorts = seen.withColumn("cohort_day", first).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return cohorts.agg(F.count("*").alias("visitors")).withColumn("cohort_size", size)


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """:func:`retention` of the stored page accesses."""
    return retention(load(spark, base, "page_access"))


VISITOR_RETENTION_SQL = """
WITH s AS (
  SELECT DISTINCT user_id, CAST(epoch_ms(access_time) AS DATE) AS day
  FROM page_access WHERE user_id IS NOT NULL AND access_time IS NOT NULL
), f AS (SELECT user_id, min(day) AS cohort_day FROM s GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS days_later, count(*) AS visitors, any_value(cohort_size) AS cohort_size
FROM s JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day
"""


def _steps(before: Column, after: Column, gap_ms: int) -> Column:
    """The steps between two views in a row, of which one may be null: a visit's begin or end."""
    step = lambda a, b: F.struct(a.alias("from_section"), b.alias("to_section"))
    leave = F.when(before.isNotNull(), step(before["section"], F.lit("(exit)")))
    enter = F.when(after.isNotNull(), step(F.lit("(entry)"), after["section"]))
    within = after["t"] - before["t"] <= gap_ms
    return F.when(within, F.array(step(before["section"], after["section"]))).otherwise(F.array_compact(F.array(leave, enter)))


def paths(accesses: DataFrame, gap_ms: int = VISIT_GAP_MS, chunk_ms: int = 600_000) -> DataFrame:
    """Steps between the site's sections, and the visitors who took them.

    A visit enters from ``(entry)`` and leaves to ``(exit)``; it ends where the visitor's next view
    is more than ``gap_ms`` later.  Views are put in order within chunks of ``chunk_ms``, and only the
    first and last ones of a chunk are compared with its neighbours, so a busy visitor is spread over tasks.
    """
    section = F.concat(F.lit("/"), F.split_part(F.substring_index("page_url", "?", 1), F.lit("/"), F.lit(4)))
    views = (
        accesses.where("user_id IS NOT NULL AND access_time IS NOT NULL AND page_url IS NOT NULL")
        .distinct()
        .select(
            "user_id",
            F.floor(F.col("access_time") / chunk_ms).alias("chunk"),
            F.struct(F.col("access_time").alias("t"), "access_id", section.alias("section")).alias("view"),
        )
    )
    ends = views.groupBy("user_id", "chunk").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    inside, chunks = Window.partitionBy("user_id", "chunk").orderBy("view"), Window.partitionBy("user_id").orderBy("chunk")
    pairs = (
        views.select("user_id", F.lag("view").over(inside).alias("before"), F.col("view").alias("after")).where("before IS NOT NULL")
        .unionByName(ends.select("user_id", F.lag("last").over(chunks).alias("before"), F.col("first").alias("after")))
        .unionByName(
            ends.select("user_id", F.col("last").alias("before"), F.lead("first").over(chunks).alias("after"))
            .where("after IS NULL")
        )
    )
    taken = pairs.select("user_id", F.inline(_steps(F.col("before"), F.col("after"), gap_ms)))
    by_visitor = taken.groupBy("user_id", "from_section", "to_section").agg(F.count("*").alias("n"))
    return by_visitor.groupBy("from_section", "to_section").agg(F.sum("n").alias("steps"), F.count("*").alias("visitors"))


def visitor_paths(spark: SparkSession, base: str) -> DataFrame:
    """:func:`paths` of the stored page accesses."""
    return paths(load(spark, base, "page_access"))


VISITOR_PATHS_SQL = """
WITH v AS (
  SELECT user_id, access_time AS t, access_id, '/' || split_part(split_part(page_url, '?', 1), '/', 4) AS section
  FROM (SELECT DISTINCT * FROM page_access WHERE user_id IS NOT NULL AND access_time IS NOT NULL AND page_url IS NOT NULL)
), o AS (
  SELECT *, lag(t) OVER w AS before, lag(section) OVER w AS last_section, lead(t) OVER w AS after
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY t, access_id NULLS FIRST, section)
), s AS (
  SELECT user_id, CASE WHEN t - before <= 1800000 THEN last_section ELSE '(entry)' END AS from_section, section AS to_section FROM o
  UNION ALL SELECT user_id, section, '(exit)' FROM o WHERE after IS NULL OR after - t > 1800000
)
SELECT from_section, to_section, count(*) AS steps, count(DISTINCT user_id) AS visitors FROM s GROUP BY ALL
"""


def peaks(sessions: DataFrame) -> DataFrame:
    """Each hour's largest number of sessions [session_start, session_end) at one moment, and the first such moment.

    Sessions are cut at full hours.  Arrivals and departures of the same millisecond are added up
    before an hour's are put in order, so an hour never has more rows than milliseconds.
    """
    spans = sessions.select(F.unix_millis("session_start").alias("start_ms"), F.unix_millis("session_end").alias("end_ms"))
    touched = F.sequence(F.floor(F.col("start_ms") / HOUR), F.floor((F.col("end_ms") - 1) / HOUR))
    begin = F.col("hour") * HOUR
    arrival = F.struct(F.greatest("start_ms", begin).alias("moment"), F.lit(1).alias("change"))
    departure = F.struct(F.col("end_ms").alias("moment"), F.lit(-1).alias("change"))
    changes = spans.withColumn("hour", F.explode(touched)).select("hour", F.inline(F.array(arrival, departure)))
    moments = changes.where(F.col("moment") < begin + HOUR).groupBy("hour", "moment").agg(F.sum("change").alias("change"))
    online = F.sum("change").over(Window.partitionBy("hour").orderBy("moment"))
    best = F.max(F.struct("online", (-F.col("moment")).alias("earlier"))).alias("best")
    return moments.withColumn("online", online).groupBy("hour").agg(best).select(
        F.timestamp_millis(begin).alias("win_start"),
        F.timestamp_millis(begin + HOUR).alias("win_end"),
        F.col("best.online").alias("peak"),
        F.timestamp_millis(-F.col("best.earlier")).alias("peak_time"),
    )


def peak_visitors_online(spark: SparkSession, base: str) -> DataFrame:
    """:func:`peaks` of all visitors' sessions."""
    return peaks(user_sessions(spark, base, VISIT_GAP_MS))


PEAK_VISITORS_ONLINE_SQL = f"""
WITH s AS (SELECT epoch_ms(session_start) AS s, epoch_ms(session_end) AS e FROM ({USER_SESSIONS_SQL})),
h AS (SELECT unnest(range(s // 3600000, (e - 1) // 3600000 + 1)) AS h, s, e FROM s),
c AS (SELECT h, greatest(s, h * 3600000) AS m, 1 AS d FROM h UNION ALL SELECT h, e, -1 FROM h WHERE e < (h + 1) * 3600000),
o AS (SELECT h, m, sum(d) OVER (PARTITION BY h ORDER BY m) AS n FROM c)
SELECT epoch_ms(h * 3600000) AS win_start, epoch_ms(h * 3600000 + 3600000) AS win_end, n::BIGINT AS peak, epoch_ms(m) AS peak_time
FROM o QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, m) = 1
"""
