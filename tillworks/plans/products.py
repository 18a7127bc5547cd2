"""Product analytics: sales rankings, conversion, market basket analysis and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import sum_money
from tillworks.operators.graph import page_rank
from tillworks.operators.ordering import top_per_group
from tillworks.operators.pairs import frequent_pairs
from tillworks.plans import sessions
from tillworks.storage.scratch import materialise


def product_categories(products: DataFrame) -> DataFrame:
    """Return one row per product ID, with the category of its first listing."""
    return products.groupBy("product_id").agg(
        F.min_by("category", "seq").alias("category")
    )


def best_sellers(sales: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products in each category by USD sales."""
    product_sales = sales.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        sum_money(F.col("amount_usd")).alias("sales_usd"),
    )
    order_by = [F.desc("sales_usd"), "product_id"]
    categorised = product_sales.join(product_categories(products), "product_id")
    ranked = top_per_group(categorised, ["category"], order_by, top_n, "sales_rank")
    return ranked.select(
        "product_id", "category", "sales_rank", "order_count", "sales_usd"
    )


def conversion_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute visits per funnel stage and the cart-to-purchase conversion rate for each product."""
    visit_events = sessions.filter_visit_events(events)
    product_visits = visit_events.groupBy("product_id", *sessions.VISIT).agg(
        *sessions.cart_flags()
    )
    counts = product_visits.groupBy("product_id").agg(
        F.count("*").alias("visits"),
        F.count_if("has_cart").alias("cart_visits"),
        F.count_if("has_removal").alias("removal_visits"),
        F.count_if("has_purchase").alias("purchase_visits"),
        F.count_if(F.expr("has_cart AND has_purchase")).alias("converted_visits"),
    )
    funnel = (
        products.select("product_id")
        .distinct()
        .join(counts, "product_id", "left")
        .fillna(0)
    )
    return funnel.withColumn(
        "conversion_rate", F.try_divide("converted_visits", "cart_visits")
    )


def carted_together(events: DataFrame, min_count: int) -> DataFrame:
    """Find product pairs added to the same cart in at least `min_count` visits, with their lift."""
    cart_adds = sessions.filter_visit_events(events).filter(
        sessions.is_event(sessions.ADD_TO_CART)
    )
    basket_items = cart_adds.select(F.struct(*sessions.VISIT), "product_id").toDF(
        "basket", "item"
    )
    return frequent_pairs(basket_items, min_count).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS carts_both",
        "baskets_a AS carts_a",
        "baskets_b AS carts_b",
        "double(shared) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def browse_rank(events: DataFrame, products: DataFrame, damping: float) -> DataFrame:
    """Compute each product's PageRank over the graph of product-to-product transitions."""
    transitions = sessions.steps(events, "product_id", "source", "target").filter(
        "source != target"
    )
    edges = materialise(transitions.withColumnRenamed("step_count", "weight"), "links")
    nodes = materialise(
        products.select(F.col("product_id").alias("node")).distinct(), "nodes"
    )
    inbound_weights = (
        edges.groupBy("target").agg(F.sum("weight")).toDF("node", "inbound_weight")
    )
    ranked = page_rank(nodes, edges, damping).join(inbound_weights, "node", "left")
    return ranked.fillna({"inbound_weight": 0}).withColumnRenamed("node", "product_id")
