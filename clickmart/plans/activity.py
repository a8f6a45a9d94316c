"""Traffic, funnel, product and customer reports over raw events.

Each report is a ``DataFrame -> DataFrame`` function over the raw event table
(the 16 typed columns, optionally with ``batch_id``).  The ``*_SQL``
constants state the same result in DuckDB SQL over a view named
``stored_events``; tests run them as an independent oracle.

Event types compare exactly (case-sensitive, untrimmed) and repeated rows
count each time unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import (
    count_where, event_date, hour_start, month_start, safe_ratio, seconds_between,
    sum_where, users_estimate, users_state,
)
from clickmart.operators.lookup import lookup_join
from clickmart.plans.text import normalize_search_text


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Events per UTC hour of day, and their average per calendar day present."""
    per_hour_day = (events.select(F.hour("timestamp").alias("hour_of_day"),
                                  event_date().alias("d"))
                    .groupBy("hour_of_day", "d").agg(F.count(F.lit(1)).alias("n")))
    # The (hour, day) table is at most 24 rows per day, so one window over it is cheap.
    days = F.size(F.collect_set("d").over(Window.partitionBy()))
    return (per_hour_day.withColumn("days", days)
            .groupBy("hour_of_day")
            .agg(F.sum("n").cast("bigint").alias("events"), F.first("days").alias("days"))
            .select(F.col("hour_of_day").cast("int"), "events",
                    (F.col("events") / F.col("days")).alias("avg_events")))


HOURLY_TRAFFIC_PROFILE_SQL = """
WITH e AS (SELECT timezone('UTC', "timestamp") AS t FROM stored_events)
SELECT CAST(hour(t) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS events,
       count(*) / (SELECT count(DISTINCT CAST(t AS DATE)) FROM e) AS avg_events
FROM e GROUP BY 1
"""


def daily_conversion_rates(events: DataFrame) -> DataFrame:
    """Daily funnel counts with view-to-cart and cart-to-checkout ratios."""
    return (events.groupBy(event_date().alias("event_date"))
            .agg(count_where(_is("page_view")).alias("page_views"),
                 count_where(_is("product_view")).alias("product_views"),
                 count_where(_is("add_to_cart")).alias("add_to_cart"),
                 count_where(_is("checkout")).alias("checkouts"))
            .withColumn("view_to_cart", safe_ratio("add_to_cart", "product_views"))
            .withColumn("cart_to_checkout", safe_ratio("checkouts", "add_to_cart")))


DAILY_CONVERSION_RATES_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
         CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
         CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS product_views,
         CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_cart,
         CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS checkouts
  FROM stored_events GROUP BY 1)
SELECT *, CASE WHEN product_views = 0 THEN NULL ELSE add_to_cart / product_views END AS view_to_cart,
          CASE WHEN add_to_cart = 0 THEN NULL ELSE checkouts / add_to_cart END AS cart_to_checkout
FROM d
"""


def top_products_daily(events: DataFrame, k: int = 3) -> DataFrame:
    """The k most viewed products of each UTC day (ties by product id)."""
    views = (events.where(_is("product_view") & F.col("product_id").isNotNull())
             .groupBy(event_date().alias("event_date"), "product_id")
             .agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("product_id"))
    return (views.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("event_date", F.col("rank").cast("int"), "product_id", "views"))


TOP_PRODUCTS_DAILY_SQL = """
WITH v AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, product_id,
         CAST(count(*) AS BIGINT) AS views
  FROM stored_events WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, product_id) AS rank FROM v)
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, views FROM r WHERE rank <= 3
"""


def top_search_queries(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent searches after Unicode, case and spacing normalisation."""
    # Normalise once per distinct (text, user) pair, not per event.
    pairs = (events.where(_is("search") & F.col("search_query").isNotNull())
             .groupBy("search_query", "user_id").agg(F.count(F.lit(1)).alias("n")))
    normed = pairs.withColumn("query", normalize_search_text(F.col("search_query"))) \
        .where(F.col("query") != "")
    per_user = normed.groupBy("query", "user_id").agg(F.sum("n").alias("n"))
    totals = per_user.groupBy("query").agg(F.sum("n").cast("bigint").alias("searches"),
                                           F.count(F.lit(1)).cast("bigint").alias("users"))
    # orderBy + limit plans as a distributed top-k (TakeOrderedAndProject).
    top = totals.orderBy(F.col("searches").desc(), F.col("query")).limit(k)
    w = Window.orderBy(F.col("searches").desc(), F.col("query"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "query", "searches", "users")


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One profile row per user id: span, active days, sessions, checkouts, spend."""
    return (events.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count_distinct(event_date()).alias("active_days"),
                 F.count_distinct("session_id").alias("sessions"),
                 count_where(_is("checkout")).alias("checkouts"),
                 sum_where("price", _is("checkout")).alias("spend")))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS events, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen,
       CAST(count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS BIGINT) AS active_days,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS checkouts,
       CAST(coalesce(sum(coalesce(price, 0)) FILTER (WHERE event_type = 'checkout'), 0) AS DOUBLE) AS spend
FROM stored_events GROUP BY user_id
"""


def session_label_summary(events: DataFrame) -> DataFrame:
    """Per (user, session label): events, first and last time, views and checkouts."""
    return (events.groupBy("user_id", "session_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
                 count_where(_is("product_view")).alias("product_views"),
                 count_where(_is("checkout")).alias("checkouts"))
            .select("user_id", "session_id", "events", "started", "ended",
                    seconds_between("ended", "started").alias("duration_s"),
                    "product_views", "checkouts"))


SESSION_LABEL_SUMMARY_SQL = """
SELECT user_id, session_id, CAST(count(*) AS BIGINT) AS events, min("timestamp") AS started,
       max("timestamp") AS ended, epoch(max("timestamp")) - epoch(min("timestamp")) AS duration_s,
       CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS product_views,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS checkouts
FROM stored_events GROUP BY user_id, session_id
"""


def cart_abandonment_daily(events: DataFrame) -> DataFrame:
    """Per day: users who added to cart, and how many of them checked out that day."""
    per_user = (events.where(F.col("user_id") != "")
                .groupBy(event_date().alias("event_date"), "user_id")
                .agg(F.max(_is("add_to_cart")).alias("carted"),
                     F.max(_is("checkout")).alias("bought")))
    return (per_user.where("carted")
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("cart_users"), count_where(F.col("bought")).alias("buyers"))
            .withColumn("abandoned", F.col("cart_users") - F.col("buyers")))


CART_ABANDONMENT_DAILY_SQL = """
WITH u AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, user_id,
         bool_or(event_type = 'add_to_cart') AS carted, bool_or(event_type = 'checkout') AS bought
  FROM stored_events WHERE user_id <> '' GROUP BY 1, 2)
SELECT event_date, CAST(count(*) AS BIGINT) AS cart_users,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS buyers,
       CAST(count(*) - count(*) FILTER (WHERE bought) AS BIGINT) AS abandoned
FROM u WHERE carted GROUP BY event_date
"""


def _with_day_share(per: DataFrame, measure: str) -> DataFrame:
    """Add ``share``: a row's measure over its day's total.

    Day totals are a small aggregate (one row per day) joined back, so no
    task ever holds all of a day's rows, however many users a day has.
    """
    totals = per.groupBy("event_date").agg(F.sum(measure).alias("_day_total"))
    return (lookup_join(per, totals, "event_date", how="inner")
            .withColumn("share", F.col(measure) / F.col("_day_total")).drop("_day_total"))


def device_mix_daily(events: DataFrame) -> DataFrame:
    """Daily events per device and their share of the day."""
    per = events.groupBy(event_date().alias("event_date"), "device") \
        .agg(F.count(F.lit(1)).alias("events"))
    return _with_day_share(per, "events").select("event_date", "device", "events", "share")


DEVICE_MIX_DAILY_SQL = """
WITH p AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, device,
                  CAST(count(*) AS BIGINT) AS events FROM stored_events GROUP BY 1, 2)
SELECT *, events / sum(events) OVER (PARTITION BY event_date) AS share FROM p
"""


def referrer_breakdown(events: DataFrame) -> DataFrame:
    """Events and distinct users per (referrer, event type); NULL referrer is a group."""
    return events.groupBy("referrer", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


REFERRER_BREAKDOWN_SQL = """
SELECT referrer, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM stored_events GROUP BY referrer, event_type
"""


def brand_revenue_share_daily(events: DataFrame) -> DataFrame:
    """Each brand's checkout revenue and its share of the day's checkout revenue."""
    per = (events.where(_is("checkout"))
           .groupBy(event_date().alias("event_date"), "brand")
           .agg(F.sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("revenue")))
    day_total = F.sum("revenue").over(Window.partitionBy("event_date"))
    return (per.withColumn("day_total", day_total)
            .where(F.col("brand").isNotNull())
            .select("event_date", "brand", "revenue",
                    safe_ratio("revenue", "day_total").alias("share")))


BRAND_REVENUE_SHARE_DAILY_SQL = """
WITH p AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, brand,
         CAST(sum(coalesce(price, 0)) AS DOUBLE) AS revenue
  FROM stored_events WHERE event_type = 'checkout' GROUP BY 1, 2),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY event_date) AS total FROM p)
SELECT event_date, brand, revenue, CASE WHEN total = 0 THEN NULL ELSE revenue / total END AS share
FROM t WHERE brand IS NOT NULL
"""


def revenue_by_category_month(events: DataFrame) -> DataFrame:
    """Monthly checkouts and revenue per category id."""
    return (events.where(_is("checkout") & F.col("category_id").isNotNull())
            .groupBy(month_start().alias("month_start"), "category_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("revenue")))


REVENUE_BY_CATEGORY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month_start, category_id,
       CAST(count(*) AS BIGINT) AS purchases, CAST(sum(coalesce(price, 0)) AS DOUBLE) AS revenue
FROM stored_events WHERE event_type = 'checkout' AND category_id IS NOT NULL GROUP BY 1, 2
"""


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product over the whole period: views, wishlist and cart actions, checkouts, revenue."""
    return (events.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(count_where(_is("product_view")).alias("views"),
                 count_where(_is("add_to_wishlist")).alias("wishlist_adds"),
                 count_where(_is("add_to_cart")).alias("cart_adds"),
                 count_where(_is("remove_from_cart")).alias("cart_removals"),
                 count_where(_is("checkout")).alias("checkouts"),
                 sum_where("price", _is("checkout")).alias("revenue")))


PRODUCT_FUNNEL_SQL = """
SELECT product_id,
       CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_wishlist') AS BIGINT) AS wishlist_adds,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS cart_removals,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS checkouts,
       CAST(coalesce(sum(coalesce(price, 0)) FILTER (WHERE event_type = 'checkout'), 0) AS DOUBLE) AS revenue
FROM stored_events WHERE product_id IS NOT NULL GROUP BY product_id
"""


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Users who checked out on at least two distinct UTC days."""
    return (events.where(_is("checkout") & (F.col("user_id") != ""))
            .groupBy("user_id")
            .agg(F.count_distinct(event_date()).alias("checkout_days"),
                 F.count(F.lit(1)).alias("checkouts"),
                 F.sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("spend"),
                 F.min("timestamp").alias("first_checkout"),
                 F.max("timestamp").alias("last_checkout"))
            .where(F.col("checkout_days") >= 2))


REPEAT_BUYERS_SQL = """
SELECT user_id, CAST(count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS BIGINT) AS checkout_days,
       CAST(count(*) AS BIGINT) AS checkouts, CAST(sum(coalesce(price, 0)) AS DOUBLE) AS spend,
       min("timestamp") AS first_checkout, max("timestamp") AS last_checkout
FROM stored_events WHERE event_type = 'checkout' AND user_id <> ''
GROUP BY user_id HAVING count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) >= 2
"""


def hourly_traffic_anomalies(events: DataFrame, factor: float = 2.5) -> DataFrame:
    """Hours whose volume is over ``factor`` times, or under 1/``factor`` of, the
    median volume of the same hour of day."""
    hours = events.groupBy(hour_start().alias("event_hour")) \
        .agg(F.count(F.lit(1)).alias("events")) \
        .withColumn("hod", F.hour("event_hour"))
    # One median per hour of day: at most 24 rows, a bounded broadcast.
    baseline = hours.groupBy("hod").agg(F.median("events").cast("double").alias("baseline"))
    return (hours.join(F.broadcast(baseline), "hod")
            .where((F.col("events") > factor * F.col("baseline"))
                   | (F.col("events") < F.col("baseline") / factor))
            .select("event_hour", "events", "baseline",
                    (F.col("events") / F.col("baseline")).alias("ratio")))


HOURLY_TRAFFIC_ANOMALIES_SQL = """
WITH h AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hr, CAST(count(*) AS BIGINT) AS events
  FROM stored_events GROUP BY 1),
b AS (SELECT hour(hr) AS hod, CAST(median(events) AS DOUBLE) AS baseline FROM h GROUP BY 1)
SELECT timezone('UTC', hr) AS event_hour, events, baseline, events / baseline AS ratio
FROM h JOIN b ON hour(h.hr) = b.hod
WHERE events > 2.5 * baseline OR events < baseline / 2.5
"""


def hot_user_detection(events: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Users whose share of a day's events exceeds ``threshold``."""
    per = events.groupBy(event_date().alias("event_date"), "user_id") \
        .agg(F.count(F.lit(1)).alias("events"))
    return (_with_day_share(per, "events").where(F.col("share") > threshold)
            .select("event_date", "user_id", "events", "share"))


HOT_USER_DETECTION_SQL = """
WITH p AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, user_id,
                  CAST(count(*) AS BIGINT) AS events FROM stored_events GROUP BY 1, 2),
s AS (SELECT *, events / sum(events) OVER (PARTITION BY event_date) AS share FROM p)
SELECT * FROM s WHERE share > 0.05
"""


def exact_daily_users(events: DataFrame) -> DataFrame:
    """Exact distinct users per day, event type and device (audits the sketch mart)."""
    return events.groupBy(event_date().alias("event_date"), "event_type", "device").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


EXACT_DAILY_USERS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, event_type, device,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM stored_events GROUP BY 1, 2, 3
"""


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Approximate distinct users per UTC calendar month."""
    return (events.groupBy(month_start().alias("month_start"))
            .agg(users_state("user_id").alias("s"))
            .select("month_start", users_estimate("s").alias("users")))


MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month_start,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS users
FROM stored_events GROUP BY 1
"""
