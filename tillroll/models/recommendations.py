"""Product recommendations by collaborative filtering on cart and purchase interactions.

Users are grouped by favourite product: the one they interacted with on the most days, with ties broken by recency.
A product's score is the number of users in the peer group who interacted with it, plus a global popularity prior
that smooths small groups. Each user belongs to one group, so training is linear in the number of interactions:
no user-user or item-item pairs are generated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.shop import CART, PURCHASE, all_not_null, is_event_type
from tillroll.functions.times import utc_date, utc_midnight
from tillroll.operators.joins import lookup, union_all
from tillroll.operators.ordered import number_rows
from tillroll.runtime import checkpoint, checkpoint_and_measure

AVERAGE_SHOPPERS = 50


def recommend_products(events: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` products per user from interactions before ``cutoff``, excluding the user's own history."""
    interactions = checkpoint(_user_product_interactions(events, cutoff))
    affinity = F.struct("days", "last_time", "product_id")
    users = checkpoint_and_measure(
        interactions.groupBy("user_id").agg(
            F.max(affinity)["product_id"].alias("favourite")
        )
    )
    user_products = checkpoint(
        lookup(
            interactions.select("user_id", "product_id"), users, ["user_id"], "inner"
        )
    )

    prior = F.count("*") * (AVERAGE_SHOPPERS / max(users.rows, 1))
    global_scores = checkpoint_and_measure(
        user_products.groupBy("product_id").agg(prior.alias("score"))
    )
    peer_counts = user_products.groupBy("favourite", "product_id").agg(
        F.count("*").alias("peers")
    )
    peer_scores = checkpoint(
        lookup(
            peer_counts, global_scores, ["product_id"], "inner", skew_from=user_products
        ).select(
            "favourite", "product_id", (F.col("peers") + F.col("score")).alias("score")
        )
    )

    score_order = [-F.col("score"), "product_id"]
    ranks = checkpoint(_candidate_ranks(users.frame, user_products, top_k))
    candidates = union_all(
        [
            lookup(
                ranks,
                number_rows(peer_scores, score_order, "rank", ["favourite"]),
                ["favourite", "rank"],
                "inner",
            ),
            lookup(
                ranks,
                number_rows(global_scores.frame, score_order, "rank"),
                ["rank"],
                "inner",
            ),
        ]
    )
    final_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*score_order)
    )
    return (
        candidates.groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(user_products, ["user_id", "product_id"], "anti")
        .select("user_id", final_rank.alias("place"), "product_id", "score")
        .filter(F.col("place") <= top_k)
    )


def _user_product_interactions(events: DataFrame, cutoff: date) -> DataFrame:
    is_eligible = all_not_null("user_id", "product_id") & (
        F.col("event_time") < utc_midnight(cutoff)
    )
    return (
        events.filter(is_eligible & is_event_type(CART, PURCHASE))
        .groupBy("user_id", "product_id")
        .agg(
            F.count_distinct(utc_date("event_time")).alias("days"),
            F.max("event_time").alias("last_time"),
        )
    )


def _candidate_ranks(
    users: DataFrame, user_products: DataFrame, top_k: int
) -> DataFrame:
    """Generate ranks 1 to ``top_k`` + n for each user who interacted with n products.

    At most n entries of a ranking are in the user's history, so these ranks always cover the top new products.
    """
    base_ranks = users.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(top_k))))
    extra_ranks = number_rows(user_products, ["product_id"], "choice", ["user_id"])
    return base_ranks.unionByName(
        extra_ranks.select(
            "user_id", "favourite", (F.col("choice") + top_k).alias("rank")
        )
    )
