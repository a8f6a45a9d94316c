"""Sales: a mart of purchases and products for BI, and scores of buyers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions import event_date
from clickmart.operators.order_statistics import exact_percentiles
from clickmart.schemas import RAW_EVENT_COLUMNS, RAW_EVENT_SCHEMA
from clickmart.sources.catalog import flatten_catalog
from clickmart.sources.day_table import days_of, read_days, replace_days

SALE_DAY = "sale_date"
SALE_COLUMNS = tuple(c for c in RAW_EVENT_COLUMNS if c != "processed_at")
SALES_SCHEMA = T.StructType([*[f for f in RAW_EVENT_SCHEMA.fields if f.name in SALE_COLUMNS],
                             T.StructField("product_key", T.StringType()), T.StructField(SALE_DAY, T.DateType())])
PRODUCT_FIELDS = ("product_name", "category_name", "brand")
SCORES = 5

BUILD_SALES_MART_SQL = """
WITH sales AS (SELECT DISTINCT * EXCLUDE (processed_at, batch_id) FROM stored_events WHERE event_type = 'checkout'),
offered AS (SELECT category_name, unnest(products) AS p FROM product_catalog),
entries AS (SELECT p.id AS id, min(p.name) AS product_name, min(category_name) AS category_name, min(p.brand) AS brand, min(p.price) AS list_price
            FROM offered WHERE p.id IS NOT NULL GROUP BY 1),
seen AS (SELECT product_id, min(product_name) AS product_name, min(category_name) AS category_name, min(brand) AS brand FROM sales GROUP BY 1),
products AS (SELECT s.product_id, CASE WHEN e.id IS NULL THEN s.product_name ELSE e.product_name END AS product_name,
                    CASE WHEN e.id IS NULL THEN s.category_name ELSE e.category_name END AS category_name,
                    CASE WHEN e.id IS NULL THEN s.brand ELSE e.brand END AS brand, e.list_price
             FROM seen s LEFT JOIN entries e ON e.id = s.product_id)
SELECT CAST(timezone('UTC', s."timestamp") AS DATE) AS sale_date, p.product_id, p.product_name, p.category_name, p.brand,
       CAST(count(*) AS BIGINT) AS sales, CAST(count(DISTINCT nullif(s.user_id, '')) AS BIGINT) AS buyers,
       coalesce(sum(s.price), 0) AS revenue, coalesce(sum(p.list_price - s.price), 0) AS discount
FROM sales s JOIN products p ON p.product_id IS NOT DISTINCT FROM s.product_id GROUP BY ALL
"""

SCORE_BUYERS_SQL = """
WITH sales AS (SELECT DISTINCT * EXCLUDE (processed_at, batch_id) FROM stored_events WHERE event_type = 'checkout' AND user_id <> ''),
buyers AS (SELECT user_id, max("timestamp") AS last_purchase, CAST(count(*) AS BIGINT) AS purchases,
                  round(sum(coalesce(price, 0)), 2) AS spend FROM sales GROUP BY 1)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_purchase) - 1)) // count(*) OVER () AS INT) AS recency,
       CAST(1 + (5 * (rank() OVER (ORDER BY purchases) - 1)) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + (5 * (rank() OVER (ORDER BY spend) - 1)) // count(*) OVER () AS INT) AS value
FROM buyers
"""


def purchases(events: DataFrame) -> DataFrame:
    """Each purchase once, however often it was loaded."""
    return events.where(F.col("event_type") == "checkout").select(*SALE_COLUMNS).distinct()


# ---- sales mart ------------------------------------------------------------------

def load_sales(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Add the purchases among ``events`` to the table of sales; those it has already stay as they are."""
    # NULL is a product too, and must be told from ''.
    key = F.coalesce(F.concat(F.lit("="), "product_id"), F.lit(""))
    rows = purchases(events).withColumn("product_key", key).withColumn(SALE_DAY, event_date())
    days = days_of(rows, SALE_DAY)
    if days:
        held = read_days(spark, path, SALES_SCHEMA).where(F.col(SALE_DAY).isin(days))
        replace_days(held.unionByName(rows).distinct(), path, SALE_DAY, days)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    return read_days(spark, path, SALES_SCHEMA)


def sold_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per product sold: its data by the catalogue, or by its sales if it isn't there.

    Of several values of a field the smallest counts.
    """
    entries = (flatten_catalog(catalog).where(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(*[F.min(c).alias(f"listed_{c}") for c in PRODUCT_FIELDS], F.min("price").alias("list_price"), F.lit(True).alias("listed")))
    seen = sales.groupBy("product_key", "product_id").agg(*[F.min(c).alias(c) for c in PRODUCT_FIELDS])
    field = [F.when(F.col("listed"), F.col(f"listed_{c}")).otherwise(F.col(c)).alias(c) for c in PRODUCT_FIELDS]
    return seen.join(entries, "product_id", "left").select("product_key", "product_id", *field, "list_price")


def sales_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, buyers, revenue and discount of each product and day.

    Equal prices of a user's purchases are counted before the join, and a user
    before the product, so a bestseller is spread over its buyers.
    """
    n, price = F.col("n"), F.col("price")
    priced = sales.groupBy(SALE_DAY, "product_key", "user_id", "price").agg(F.count("*").alias("n"))
    users = priced.join(products.select("product_key", "list_price"), "product_key").groupBy(SALE_DAY, "product_key", "user_id").agg(
        F.sum("n").alias("n"), F.sum(n * price).alias("revenue"), F.sum(n * (F.col("list_price") - price)).alias("discount"))
    totals = users.groupBy(SALE_DAY, "product_key").agg(
        F.sum("n").alias("sales"), F.count_if(F.col("user_id") != "").alias("buyers"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("revenue", "discount")])
    return totals.join(products, "product_key").select(
        SALE_DAY, "product_id", *PRODUCT_FIELDS, "sales", "buyers", "revenue", "discount")


# ---- buyers ------------------------------------------------------------------------

def score_buyers(events: DataFrame) -> DataFrame:
    """Each buyer's last purchase, purchases and spend, with scores from 1 to 5 for them.

    A score says how many fifths of the buyers have a smaller value.  It follows
    from the four values at which a fifth ends, so buyers are never sorted as a whole.
    """
    buyers = purchases(events.where(F.col("user_id") != "")).groupBy("user_id").agg(
        F.max("timestamp").alias("last_purchase"), F.count("*").alias("purchases"),
        F.round(F.sum(F.coalesce("price", F.lit(0.0))), 2).alias("spend"))
    value = F.col("value")
    # Buckets hold an hour, or values within a thousandth of each other.
    measures = {"recency": ("last_purchase", F.date_trunc("hour", value)), "frequency": ("purchases", _magnitude(value)),
                "value": ("spend", _magnitude(value))}
    percents = tuple(100 * i // SCORES for i in range(1, SCORES))
    limits = [exact_percentiles(buyers, column, bucket, percents).agg(F.collect_list("value").alias(f"{name}_limits"))
              for name, (column, bucket) in measures.items()]
    one_row = reduce(lambda left, right: left.join(right, "one"), [rows.withColumn("one", F.lit(1)) for rows in limits])
    scores = [F.expr(f"size(filter({name}_limits, x -> x < {column})) + 1").alias(name) for name, (column, _) in measures.items()]
    return (buyers.withColumn("one", F.lit(1)).join(F.broadcast(one_row), "one")
            .select("user_id", "last_purchase", "purchases", "spend", *scores))


def _magnitude(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1000)
