"""Recommend products that each customer has not purchased yet.

A product's score is the probability that it is the customer's next new purchase: their affinity for its
category, multiplied by its share of that category's buyers. Affinity starts from a global prior and shifts
towards the customer's own history as their purchases accumulate.

Within a category, and across the categories that a customer never bought from, the score increases with
popularity. The exact top N can therefore be found near the top of a few best-seller rankings, and no
customer is ever scored against the whole catalogue.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.models.runs import DEFAULT_CUTOFF, ModelRun, report_model_run
from waybill.operators.ranking import (
    POSITION_COLUMN,
    top_n_per_group,
    with_preceding_totals,
)
from waybill.sources.scratch import Scratch
from waybill.sources.tables import write_table

# Weight of the global prior, as a pseudo-count of products purchased by the customer.
PRIOR_PRODUCTS = 10

_PURCHASE_KEY = ["customer_id", "product_card_id"]
# Best-seller lists are keyed by category; this key identifies the list of all products.
_GLOBAL_LIST = "all"


def run_recommendations(
    silver: DataFrame, output_path: str, cutoff: date = DEFAULT_CUTOFF, count: int = 10
) -> ModelRun:
    """Recommend ``count`` products to each customer with purchases before ``cutoff``, training only on those lines.

    Writes ``recommendations``, and ``quality.json`` with the number of hits (recommendations later purchased)
    for both the model and a global popularity baseline.
    """
    lines = silver.where(F.isnotnull("product_card_id"))
    train = lines.where(F.col("order_date") < cutoff)
    test = lines.where(F.col("order_date") >= cutoff)
    with Scratch(silver.sparkSession, "recommendations") as scratch:
        purchases = scratch.stage(
            train.groupBy(*_PURCHASE_KEY).agg(F.min("category_id").alias("category_id"))
        )
        rankings = scratch.stage(_rank_best_sellers(purchases))
        recommendations = write_table(
            _recommend_top_products(purchases, rankings, count),
            f"{output_path}/recommendations",
        )
        baseline = _recommend_top_products(
            purchases, rankings.where(F.col("list") == _GLOBAL_LIST), count
        )
        metrics = _count_hits(
            {"hits": recommendations, "baseline_hits": baseline}, test
        )
    return report_model_run(recommendations, metrics, output_path)


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Count each product's ``buyers`` and assign its zero-based rank (``place``) per category and globally."""
    products = purchases.groupBy("product_card_id").agg(
        F.count("*").alias("buyers"),
        F.min("category_id").cast("string").alias("category"),
    )
    list_entries = products.select(
        "product_card_id",
        "buyers",
        F.explode(F.array("category", F.lit(_GLOBAL_LIST))).alias("list"),
    ).where(F.isnotnull("list"))
    return with_preceding_totals(
        list_entries,
        [F.desc("buyers"), F.asc("product_card_id")],
        {"place": F.lit(1)},
        ["list"],
    )


def _compute_customer_affinities(
    purchases: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Per customer and list, compute the ranks of purchased products (``places``) and the score per buyer (``weight``).

    The collected arrays are bounded by the catalogue size, regardless of how many lines a customer has.
    """
    list_totals = rankings.groupBy("list").agg(F.sum("buyers").alias("list_buyers"))
    purchases_per_list = (
        purchases.join(rankings.join(list_totals, "list"), "product_card_id")
        .repartition("customer_id")
        .groupBy("customer_id", "list", "list_buyers")
        .agg(F.count("*").alias("owned"), F.collect_list("place").alias("places"))
    )
    is_global_list = F.col("list") == _GLOBAL_LIST
    customer_window = Window.partitionBy("customer_id")
    customer_affinity = F.when(is_global_list, 0).otherwise(
        F.col("owned") / F.col("list_buyers")
    )
    prior_affinity = PRIOR_PRODUCTS / F.max("list_buyers").over(customer_window)
    weight = (customer_affinity + prior_affinity) / (
        F.max("owned").over(customer_window) + PRIOR_PRODUCTS
    )
    return purchases_per_list.select(
        "customer_id", "list", "places", weight.alias("weight")
    )


def _recommend_top_products(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Score the first ``count`` unpurchased products on each of a customer's lists and keep the top ``count``."""
    unpurchased_ranks = F.array_except(
        F.sequence(F.lit(0), F.size("places") + count - 1), "places"
    )
    candidates = (
        _compute_customer_affinities(purchases, rankings)
        .withColumn("place", F.explode(F.slice(unpurchased_ranks, 1, count)))
        .join(rankings, ["list", "place"])
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max(F.col("weight") * F.col("buyers")).alias("score"))
    )
    top_products = top_n_per_group(
        candidates, ["customer_id"], [F.desc("score"), F.asc("product_card_id")], count
    )
    return top_products.select(
        "customer_id", POSITION_COLUMN, "product_card_id", "score"
    )


def _count_hits(
    recommendation_sets: Mapping[str, DataFrame], test: DataFrame
) -> dict[str, int]:
    """Count the recommendations in each set that match a purchase in ``test``."""
    tagged = (
        df.select(*_PURCHASE_KEY, F.lit(name).alias("offer"))
        for name, df in recommendation_sets.items()
    )
    hits = reduce(DataFrame.union, tagged).join(test, _PURCHASE_KEY, "left_semi")
    return dict.fromkeys(recommendation_sets, 0) | dict(
        hits.groupBy("offer").count().collect()
    )
