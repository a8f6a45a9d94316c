"""What visitors do over time: visits, return by week, steps to a purchase, last page.

Each report is a ``DataFrame -> DataFrame`` function over the raw event table.
Only events of known users count; ids and event types compare exactly.  One user
may own much of the table, so a user's events are first summed up within short
spans of time: a window over one user holds spans, never single events.  The
``*_SQL`` constants state the same results in DuckDB SQL over ``stored_events``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import count_where, event_date, hour_start, seconds_between, sum_where

VISIT_GAP_S = 30 * 60
NO_PAGE = "(none)"


def _of_known_users(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id") != "")


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def sessionize_visits(events: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Each user's visits: events that follow one another by at most ``gap_s`` seconds.

    Events in the same span of that length are surely of one visit.
    """
    span = F.floor(F.unix_micros("timestamp") / F.lit(gap_s * 1_000_000))
    # The first time, then the smallest url seen at that time, NULL last.
    first = F.struct("timestamp", F.col("url").isNull().alias("no_url"), "url")
    spans = _of_known_users(events).groupBy("user_id", span.alias("span")).agg(
        F.min(first).alias("first"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("events"),
        count_where(_is("product_view")).alias("product_views"), count_where(_is("checkout")).alias("checkouts"),
        sum_where("price", _is("checkout")).alias("revenue"))
    in_order = Window.partitionBy("user_id").orderBy("span")
    idle = F.unix_micros("first.timestamp") - F.unix_micros(F.lag("ended").over(in_order))
    begins = spans.withColumn("begins", F.when(idle <= gap_s * 1_000_000, 0).otherwise(1))
    return (begins.withColumn("visit", F.sum("begins").over(in_order))
            .groupBy("user_id", "visit")
            .agg(F.min("first").alias("first"), F.max("ended").alias("ended"),
                 *[F.sum(c).alias(c) for c in ("events", "product_views", "checkouts", "revenue")])
            .select("user_id", F.col("first.timestamp").alias("started"), "ended", "events",
                    F.col("first.url").alias("entry_url"), "product_views", "checkouts", "revenue"))


SESSIONIZE_VISITS_SQL = """
WITH e AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS before
  FROM stored_events WHERE user_id <> ''),
v AS (
  SELECT *, sum(CASE WHEN "timestamp" - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit
  FROM e),
s AS (SELECT *, min("timestamp") OVER (PARTITION BY user_id, visit) AS started FROM v)
SELECT user_id, started, max("timestamp") AS ended, count(*) AS events,
       min(url) FILTER (WHERE "timestamp" = started) AS entry_url,
       count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkouts,
       coalesce(sum(price) FILTER (WHERE event_type = 'checkout'), 0) AS revenue
FROM s GROUP BY user_id, visit, started
"""


def weekly_user_cohorts(events: DataFrame) -> DataFrame:
    """Users by the week of their first event, and the share active in each later week."""
    week = F.date_trunc("week", event_date()).cast("date")
    weeks = _of_known_users(events).select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    active = (weeks.withColumn("cohort_week", cohort)
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone is active in the first week.
    users = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return (active.withColumn("cohort_users", users)
            .select("cohort_week", "weeks_later", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("share")))


WEEKLY_USER_COHORTS_SQL = """
WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM stored_events WHERE user_id <> ''),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS share
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""


def product_path_conversion(events: DataFrame) -> DataFrame:
    """Per product, the users who viewed it, then put it in the cart, then bought it."""
    keys = ["user_id", "product_id"]
    known = _of_known_users(events).where(F.col("product_id").isNotNull())

    def first_after(reached: DataFrame, event_type: str, before: str, name: str) -> DataFrame:
        step = known.where(_is(event_type)).select(*keys, F.col("timestamp").alias(name))
        return (step.join(reached, keys).where(F.col(name) >= F.col(before))
                .groupBy(*keys).agg(F.min(name).alias(name)))

    views = known.where(_is("product_view")).groupBy(*keys).agg(F.min("timestamp").alias("viewed"))
    carts = first_after(views, "add_to_cart", "viewed", "carted")
    buys = first_after(carts, "checkout", "carted", "bought")
    return (views.join(carts, keys, "left").join(buys, keys, "left")
            .groupBy("product_id")
            .agg(F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers"),
                 (F.avg(seconds_between("bought", "viewed")) / 3600).alias("hours_to_buy")))


PRODUCT_PATH_CONVERSION_SQL = """
WITH e AS (SELECT * FROM stored_events WHERE user_id <> '' AND product_id IS NOT NULL),
v AS (SELECT user_id, product_id, min("timestamp") AS viewed FROM e WHERE event_type = 'product_view' GROUP BY ALL),
c AS (SELECT user_id, product_id, min("timestamp") AS carted FROM e JOIN v USING (user_id, product_id)
      WHERE event_type = 'add_to_cart' AND "timestamp" >= viewed GROUP BY ALL),
b AS (SELECT user_id, product_id, min("timestamp") AS bought FROM e JOIN c USING (user_id, product_id)
      WHERE event_type = 'checkout' AND "timestamp" >= carted GROUP BY ALL)
SELECT product_id, count(*) AS viewers, count(carted) AS carters, count(bought) AS buyers,
       avg(epoch_us(bought) - epoch_us(viewed)) / 3.6e9 AS hours_to_buy
FROM v LEFT JOIN c USING (user_id, product_id) LEFT JOIN b USING (user_id, product_id) GROUP BY product_id
"""


def revenue_by_last_page(events: DataFrame) -> DataFrame:
    """Purchases credited to the page their buyer viewed last, however long before.

    The last page is looked up within the hour, else taken over from the hours before.
    """
    page = F.when(_is("page_view"), F.substring_index("url", "?", 1))
    moments = (_of_known_users(events).where(_is("checkout") | (_is("page_view") & F.col("url").isNotNull()))
               .groupBy("user_id", hour_start().alias("hour"), "timestamp")
               .agg(F.min(page).alias("page"), count_where(_is("checkout")).alias("checkouts"),
                    sum_where("price", _is("checkout")).alias("revenue")))
    hours = moments.groupBy("user_id", "hour").agg(
        F.max(F.when(F.col("page").isNotNull(), F.struct("timestamp", "page")))["page"].alias("page"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = hours.select("user_id", "hour", F.last("page", ignorenulls=True).over(earlier).alias("page_before"))
    so_far = Window.partitionBy("user_id", "hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("page", F.last("page", ignorenulls=True).over(so_far))
            .where(F.col("checkouts") > 0).join(taken_over, ["user_id", "hour"])
            .groupBy(F.coalesce("page", "page_before", F.lit(NO_PAGE)).alias("page"), "user_id")
            .agg(F.sum("checkouts").alias("checkouts"), F.sum("revenue").alias("revenue"))
            .groupBy("page")
            .agg(F.sum("checkouts").alias("checkouts"), F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue")))


REVENUE_BY_LAST_PAGE_SQL = """
WITH p AS (
  SELECT user_id, "timestamp", min(split_part(url, '?', 1)) AS page FROM stored_events
  WHERE event_type = 'page_view' AND url IS NOT NULL AND user_id <> '' GROUP BY ALL),
c AS (SELECT user_id, "timestamp", price FROM stored_events WHERE event_type = 'checkout' AND user_id <> '')
SELECT coalesce(page, '(none)') AS page, count(*) AS checkouts, count(DISTINCT c.user_id) AS buyers,
       coalesce(sum(price), 0) AS revenue
FROM c ASOF LEFT JOIN p ON c.user_id = p.user_id AND c."timestamp" >= p."timestamp" GROUP BY 1
"""
