"""The nested product catalogue: loading, flattening and lookups against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.lookup import lookup_join
from clickmart.schemas import CATALOG_SCHEMA, PRODUCT_EVENT_TYPES

CATALOG_PRODUCT_COLUMNS = ("product_id", "product_name", "brand", "price", "url",
                           "category_id", "category_name")


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the nested catalogue (one row per category) with its fixed schema.

    ``fmt="json"`` reads documents of the same shape, one or more per file.
    """
    if fmt == "json":
        return spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(path)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def flatten_catalog(catalog: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per product element, carrying its category id and name.

    Categories with an empty or NULL product list give no row; repeated
    products stay repeated.  ``with_position`` adds the element's list index.
    """
    exploded = catalog.select("category_id", "category_name",
                              F.posexplode("products").alias("pos", "p"))
    cols = [F.col("p.id").alias("product_id"), F.col("p.name").alias("product_name"),
            F.col("p.brand").alias("brand"), F.col("p.price").alias("price"),
            F.col("p.url").alias("url"), "category_id", "category_name"]
    if with_position:
        cols.append("pos")
    return exploded.select(*cols)


def catalog_by_product(catalog: DataFrame) -> DataFrame:
    """One catalogue entry per product id: for a repeated id, the entry with the
    smallest category id, then the first in list order."""
    flat = flatten_catalog(catalog, with_position=True).where(F.col("product_id").isNotNull())
    entry = F.struct(*[F.col(c) for c in CATALOG_PRODUCT_COLUMNS[1:]])
    return (flat.groupBy("product_id")
            .agg(F.min_by(entry, F.struct("category_id", "pos")).alias("e"))
            .select("product_id", *[F.col(f"e.{c}").alias(c) for c in CATALOG_PRODUCT_COLUMNS[1:]]))


def attach_product(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalogue name, category, brand, price and URL to product events.

    Other event types, NULL ids and ids absent from the catalogue get NULLs.
    Every event row is kept.
    """
    entries = catalog_by_product(catalog).select(
        F.col("product_id").alias("_pid"),
        *[F.col(c).alias(f"_cat_{c}") for c in CATALOG_PRODUCT_COLUMNS[1:]])
    keyed = events.withColumn(
        "_key", F.when(F.col("event_type").isin(*PRODUCT_EVENT_TYPES), F.col("product_id")))
    joined = lookup_join(keyed, entries, F.col("_key") == F.col("_pid"), how="left")
    return joined.select("event_id", "event_type", "product_id",
                         *[F.col(f"_cat_{c}").alias(c) for c in CATALOG_PRODUCT_COLUMNS[1:]])


def catalog_mismatches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per stored product id with a problem: events, unknown id, price and name drift."""
    # Collapse events to distinct (id, price, name) first; the join then sees
    # a few rows per product instead of every event.
    per_value = (events.where(F.col("product_id").isNotNull())
                 .groupBy("product_id", "price", "product_name")
                 .agg(F.count(F.lit(1)).alias("n")))
    entries = catalog_by_product(catalog).select(
        F.col("product_id").alias("_pid"), F.col("price").alias("_cprice"),
        F.col("product_name").alias("_cname"))
    joined = lookup_join(per_value, entries, F.col("product_id") == F.col("_pid"), how="left")
    known = F.col("_pid").isNotNull()
    price_bad = F.col("price").isNull() | (F.col("_cprice").isNotNull()
                                           & (F.col("price") != F.col("_cprice")))
    name_bad = known & ~F.col("product_name").eqNullSafe(F.col("_cname"))
    result = (joined.groupBy("product_id")
              .agg(F.sum("n").cast("bigint").alias("events"),
                   (~F.max(known)).alias("unknown"),
                   F.sum(F.when(price_bad, F.col("n")).otherwise(0)).cast("bigint").alias("price_differs"),
                   F.sum(F.when(name_bad, F.col("n")).otherwise(0)).cast("bigint").alias("name_differs")))
    return result.where(F.col("unknown") | (F.col("price_differs") > 0) | (F.col("name_differs") > 0))


LOAD_CATALOG_SQL = """
SELECT p.id AS product_id, p.name AS product_name, p.brand AS brand, p.price AS price, p.url AS url,
       category_id, category_name
FROM (SELECT category_id, category_name, unnest(products) AS p FROM product_catalog)
"""

# One catalogue entry per product id (smallest category id, then list order).
_CATALOG_BY_PRODUCT_SQL = """
WITH flat AS (
  SELECT category_id, category_name, unnest(products) AS p, generate_subscripts(products, 1) AS pos
  FROM product_catalog),
ranked AS (
  SELECT p.id AS id, p.name AS name, p.brand AS brand, p.price AS price, p.url AS url,
         category_id, category_name,
         row_number() OVER (PARTITION BY p.id ORDER BY category_id NULLS FIRST, pos) AS rn
  FROM flat WHERE p.id IS NOT NULL)
SELECT * FROM ranked WHERE rn = 1
"""

ATTACH_PRODUCT_SQL = f"""
WITH one AS ({_CATALOG_BY_PRODUCT_SQL})
SELECT e.event_id, e.event_type, e.product_id, o.name AS product_name, o.category_id,
       o.category_name, o.brand, o.price, o.url
FROM stored_events e LEFT JOIN one o
  ON e.event_type IN ('product_view', 'add_to_cart', 'add_to_wishlist', 'remove_from_cart', 'checkout')
 AND e.product_id = o.id
"""

CATALOG_MISMATCHES_SQL = f"""
WITH one AS ({_CATALOG_BY_PRODUCT_SQL}),
m AS (
  SELECT e.product_id, CAST(count(*) AS BIGINT) AS events, bool_and(o.id IS NULL) AS unknown,
         CAST(count(*) FILTER (WHERE e.price IS NULL OR (o.price IS NOT NULL AND e.price <> o.price)) AS BIGINT)
           AS price_differs,
         CAST(count(*) FILTER (WHERE o.id IS NOT NULL AND e.product_name IS DISTINCT FROM o.name) AS BIGINT)
           AS name_differs
  FROM stored_events e LEFT JOIN one o ON e.product_id = o.id
  WHERE e.product_id IS NOT NULL GROUP BY e.product_id)
SELECT * FROM m WHERE unknown OR price_differs > 0 OR name_differs > 0
"""
