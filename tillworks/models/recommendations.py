"""Product recommendations based on each customer's category affinity.

A product's score estimates the probability that it is the customer's next purchase: the category's
share of the customer's purchases, times the product's share of that category's buyers. To smooth
sparse histories, each customer gets one pseudo-purchase distributed by overall popularity.

Products rank the same within a category for all customers. The exact top N can therefore be taken
from popularity rankings, without scoring any customer against the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.ordering import top_per_group, with_row_index
from tillworks.plans.products import product_categories
from tillworks.storage.scratch import materialise

# There is one ranking per category, plus one `overall` ranking.
_RANKING_KEY = ("overall", "category")
_STACK_RANKINGS_EXPR = (
    "stack(2, false, category, true, string(NULL)) AS (overall, category)"
)

_RANKS_PER_ROW = 1_000


def recommend(history: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` highest-scoring unpurchased products for each customer in `history`."""
    purchases = history.select("customer_id", "product_id").distinct()
    purchases = materialise(
        lookup(purchases, product_categories(products), ["product_id"]), "owned"
    )
    stacked_purchases = purchases.selectExpr(
        "customer_id", "product_id", _STACK_RANKINGS_EXPR
    )
    affinities = stacked_purchases.groupBy("customer_id", *_RANKING_KEY).agg(
        F.count("*").alias("owned")
    )

    ranks = _candidate_ranks(affinities, top_n)
    candidates = lookup(
        ranks, _rank_by_popularity(stacked_purchases), [*_RANKING_KEY, "place"], "inner"
    )
    weighted = candidates.selectExpr(
        "customer_id",
        "product_id",
        "overall_share + if(overall, 0, owned * share) AS weight",
    )
    unpurchased = (
        weighted.groupBy("customer_id", "product_id")
        .agg(F.max("weight").alias("weight"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    order_by = [F.desc("weight"), "product_id"]
    recommendations = top_per_group(
        unpurchased, ["customer_id"], order_by, top_n, "list_rank"
    )
    return recommendations.join(
        purchases.groupBy("customer_id").count(), "customer_id"
    ).selectExpr(
        "customer_id", "list_rank", "product_id", "weight / (count + 1) AS score"
    )


def _rank_by_popularity(stacked_purchases: DataFrame) -> DataFrame:
    """Compute each product's rank (`place`) and share of buyers, per category and overall."""
    buyer_counts = stacked_purchases.groupBy(*_RANKING_KEY, "product_id").agg(
        F.count("*").alias("buyers")
    )
    ranked = with_row_index(
        buyer_counts, [F.desc("buyers"), "product_id"], "place", within=_RANKING_KEY
    )
    ranking_totals = ranked.groupBy(*_RANKING_KEY).agg(F.sum("buyers").alias("size"))
    overall_total = stacked_purchases.agg(F.count_if("overall")).scalar()
    shares = {
        "share": F.expr("buyers / size"),
        "overall_share": F.col("buyers") / overall_total,
    }
    return materialise(
        lookup(ranked, ranking_totals, _RANKING_KEY).withColumns(shares), "charts"
    )


def _candidate_ranks(affinities: DataFrame, top_n: int) -> DataFrame:
    """Generate enough ranks per ranking to leave `top_n` after excluding purchased products.

    A shared account may have bought most of the catalogue, so long rank ranges are split into
    chunks and repartitioned to avoid skew.
    """
    max_rank = f"owned + {top_n - 1}"
    chunks = affinities.selectExpr(
        "*", f"explode(sequence(0, {max_rank}, {_RANKS_PER_ROW})) AS start"
    )
    ranks = F.expr(
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, {max_rank})))"
    )
    return chunks.repartition("customer_id", "start").withColumn("place", ranks)
