"""Product recommendations from what users with the same interests chose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Events that show an interest in a product.
INTEREST_TYPES = ("add_to_cart", "add_to_wishlist", "checkout")
# Interests of one user from which on the pairs are made by several tasks.
MANY_INTERESTS = 1_000
PARTS = 32

RECOMMEND_PRODUCTS_SQL = """
WITH liked AS (SELECT DISTINCT user_id, product_id FROM stored_events
               WHERE user_id <> '' AND product_id IS NOT NULL AND event_type IN ('add_to_cart', 'add_to_wishlist', 'checkout')),
offered AS (SELECT DISTINCT p.id AS product_id FROM (SELECT unnest(products) AS p FROM product_catalog) WHERE p.id IS NOT NULL),
together AS (SELECT a.product_id AS liked_id, b.product_id, count(*) AS n FROM liked a JOIN liked b USING (user_id)
             JOIN offered o ON o.product_id = b.product_id GROUP BY ALL),
scores AS (SELECT l.user_id, t.product_id, sum(t.n) AS score FROM liked l JOIN together t ON t.liked_id = l.product_id
           WHERE (l.user_id, t.product_id) NOT IN (SELECT (user_id, product_id) FROM liked) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM scores)
SELECT user_id, CAST(rank AS INT) AS rank, product_id, CAST(score AS BIGINT) AS score FROM ranked WHERE rank <= 3
"""


def recommend_products(events: DataFrame, products: DataFrame, count: int = 3) -> DataFrame:
    """Up to ``count`` products for each interested user, best first.

    A product's score is how often users were interested in it together with
    each of the user's own products.  Only ``products(product_id)`` are offered.
    The pairs of a user with very many interests are made by several tasks, and
    so are the scores that follow from a product that very many users like.
    """
    liked = (events.where((F.col("user_id") != "") & F.col("product_id").isNotNull() & F.col("event_type").isin(*INTEREST_TYPES))
             .select("user_id", "product_id").distinct())
    offered = products.select("product_id").distinct()
    parts = F.when(F.count("*").over(Window.partitionBy("user_id")) > MANY_INTERESTS, PARTS).otherwise(1)
    spread = liked.withColumn("parts", parts)
    own = spread.select("user_id", F.col("product_id").alias("liked_id"), F.pmod(F.hash("product_id"), F.col("parts")).alias("part"))
    other = spread.join(offered, "product_id", "left_semi").select(
        "user_id", "product_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    together = own.join(other, ["user_id", "part"]).groupBy("liked_id", "product_id").agg(F.count("*").alias("n"))

    dealt = liked.select("user_id", F.col("product_id").alias("liked_id"), F.pmod(F.hash("user_id"), F.lit(PARTS)).alias("part"))
    scores = (dealt.join(together.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["liked_id", "part"])
              .groupBy("user_id", "product_id").agg(F.sum("n").alias("score"))
              .join(liked, ["user_id", "product_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= count).select("user_id", "rank", "product_id", "score")
