"""Market basket analysis: product pair affinity and frequent itemsets.

A basket is the set of distinct products in an order. Basket size is unbounded, so both jobs prune
infrequent products first and avoid collecting an entire large basket into one row.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import null_safe_join
from waybill.operators.ranking import top_n_per_group
from waybill.sources.scratch import Scratch
from waybill.sources.tables import counted

# Baskets above this size are split into tiles of roughly this many products.
TILE_SIZE = 64


def _get_basket_items(silver: DataFrame) -> DataFrame:
    return (
        silver.select("order_id", F.col("product_card_id").alias("product"))
        .dropna()
        .distinct()
    )


def pair_affinity(
    silver: DataFrame, min_orders: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift.

    Uses prefix filtering: a qualifying pair's smallest shared basket cannot be among either product's
    ``min_orders - 1`` largest. Up to that many large baskets are therefore deferred per product. Candidate
    pairs are counted from the remaining items, then looked up in the deferred baskets. The result is exact,
    and the cost of large orders with little overlap is linear in their size.
    """
    if min_orders < 1:
        raise ValueError("a pair must share at least one order")
    scratch = Scratch(silver.sparkSession, "pairs").until_exit()
    items = scratch.stage(_get_basket_items(silver))
    basket_sizes, basket_metrics = counted(
        items.groupBy("order_id").agg(F.count("*").alias("size"))
    )
    large_baskets = scratch.stage(basket_sizes.where(F.col("size") > tile_size))
    large_basket_items = null_safe_join(items, large_baskets, ["order_id"])
    deferred = top_n_per_group(
        large_basket_items,
        ["product"],
        [F.desc("size"), F.asc("order_id")],
        min_orders - 1,
    )

    occurrences = items.select("product", F.lit(None).alias("order_id")).union(
        deferred.select("product", "order_id")
    )
    products = occurrences.groupBy("product").agg(
        F.count_if(F.isnull("order_id")).alias("orders"),
        F.collect_list("order_id").alias("set_aside"),
    )
    products = scratch.stage(products.where(F.col("orders") >= min_orders))
    candidate_items = items.join(products, "product").where(
        ~F.array_contains("set_aside", F.col("order_id"))
    )
    candidates = (
        _tally_pairs(
            scratch.stage(
                _split_baskets_into_tiles(candidate_items, large_baskets, tile_size)
            )
        )
        .join(products.toDF("product_a", "orders_a", "set_aside_a"), "product_a")
        .join(products.toDF("product_b", "orders_b", "set_aside_b"), "product_b")
    )
    pairs = _add_large_basket_counts(candidates, large_basket_items)
    pair_orders = F.col("pair_orders")
    return pairs.where(pair_orders >= min_orders).select(
        "product_a",
        "product_b",
        pair_orders,
        "orders_a",
        "orders_b",
        (pair_orders / F.col("orders_a")).alias("confidence_a_to_b"),
        (pair_orders / F.col("orders_b")).alias("confidence_b_to_a"),
        (
            pair_orders
            / F.col("orders_a")
            * basket_metrics.get["rows"]
            / F.col("orders_b")
        ).alias("lift"),
    )


def _add_large_basket_counts(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Compute ``pair_orders`` as each pair's initial count plus the deferred baskets containing both products."""
    other = F.when(
        F.array_contains("set_aside_a", F.col("order_id")), F.col("product_b")
    ).otherwise(F.col("product_a"))
    lookups = candidates.withColumn(
        "order_id", F.explode_outer(F.array_union("set_aside_a", "set_aside_b"))
    )
    return (
        lookups.withColumn("product", other)
        .join(large_basket_items, ["order_id", "product"], "left")
        .groupBy("product_a", "product_b", "orders_a", "orders_b")
        .agg((F.max("count") + F.count("size")).alias("pair_orders"))
    )


def _split_baskets_into_tiles(
    items: DataFrame, large_baskets: DataFrame, tile_size: int
) -> DataFrame:
    """Hash each large basket's products into tiles. Other baskets get a single row with a null ``tile``."""
    return (
        null_safe_join(items, large_baskets, ["order_id"], "left")
        .withColumn("tiles", F.ceil(F.col("size") / tile_size))
        .groupBy(
            "order_id",
            "tiles",
            F.pmod(F.xxhash64("product"), F.col("tiles")).alias("tile"),
        )
        .agg(F.collect_list("product").alias("products"))
    )


def _tally_pairs(tiles: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair.

    Pairs are aggregated map-side, so only partial counts are shuffled. Each pair of tiles in a
    large basket has its own join key, which distributes the basket across tasks to avoid skew.
    """

    def replicate_tiles(
        tile_col: str, other_tile_col: str, products_col: str
    ) -> DataFrame:
        tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        return tiles.select("order_id", "tile", tile_ids, "products").toDF(
            "order_id", tile_col, other_tile_col, products_col
        )

    left = replicate_tiles("first_tile", "second_tile", "firsts")
    right = replicate_tiles("second_tile", "first_tile", "seconds")
    tile_pairs = left.hint("merge").join(
        right, ["order_id", "first_tile", "second_tile"]
    )
    return (
        tile_pairs.select("firsts", "seconds")
        .union(tiles.where(F.isnull("tile")).select("products", "products"))
        .select(F.explode("firsts").alias("product_a"), "seconds")
        .select("product_a", F.explode("seconds").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .count()
    )


def frequent_sets(
    silver: DataFrame, min_support: Fraction = Fraction(1, 1000), min_orders: int = 5
) -> DataFrame:
    """Return all itemsets, of any size, that meet both the ``min_orders`` and ``min_support`` thresholds.

    As in Apriori, each pass extends only frequent itemsets by one product, which avoids enumerating
    every subset of a large basket. Baskets are collected from frequent products only, of which
    there are at most the mean basket size divided by ``min_support``, and identical baskets are
    aggregated. Each pass is materialized for the next and, unlike FP-growth, no task holds an
    FP-tree in memory.
    """
    scratch = Scratch(silver.sparkSession, "product-sets").until_exit()
    items = scratch.stage(_get_basket_items(silver))
    basket_count = items.select("order_id").distinct().count()
    threshold = max(min_orders, math.ceil(basket_count * min_support), 1)

    def stage_frequent_itemsets(sets: DataFrame) -> DataFrame:
        counts = sets.groupBy("chosen").agg(F.sum("count").alias("count"))
        return scratch.stage(counts.where(F.col("count") >= threshold))

    singletons = items.withColumns({"chosen": F.array("product"), "count": F.lit(1)})
    levels = [stage_frequent_itemsets(singletons)]
    baskets = (
        singletons.join(levels[0], "chosen", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product")).alias("products"))
        .where(F.size("products") > 1)
    )
    sets = _extend_itemsets(
        scratch.stage(baskets.groupBy("products").count()).withColumn(
            "chosen", F.array()
        )
    )
    while True:
        levels.append(stage_frequent_itemsets(_extend_itemsets(sets)))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if levels[-1].count() <= len(levels):
            break
        sets = _extend_itemsets(scratch.stage(_prune_candidates(sets, levels[-1])))

    return reduce(DataFrame.union, levels).select(
        F.array_join(F.col("chosen").cast("array<string>"), ",").alias("product_set"),
        F.size("chosen").alias("set_size"),
        F.col("count").alias("order_count"),
        F.try_divide("count", F.lit(basket_count)).alias("support"),
    )


def _extend_itemsets(sets: DataFrame) -> DataFrame:
    """Extend each ``chosen`` itemset by each of its ``products``, keeping the later products as candidates."""
    exploded = sets.select(
        "chosen",
        "count",
        "products",
        F.posexplode("products").alias("place", "product"),
    )
    suffix = F.slice("products", F.col("place") + 2, F.size("products"))
    return exploded.select(
        F.concat("chosen", F.array("product")).alias("chosen"),
        suffix.alias("products"),
        "count",
    )


def _prune_candidates(sets: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep only products that extend an itemset to a frequent one, dropping rows with fewer than two left."""
    extensions = frequent_itemsets.groupBy(
        F.slice("chosen", 1, F.size("chosen") - 1).alias("chosen")
    ).agg(F.collect_list(F.element_at("chosen", -1)).alias("additions"))
    return (
        null_safe_join(sets, extensions, ["chosen"])
        .withColumn("products", F.array_intersect("products", "additions"))
        .where(F.size("products") > 1)
        .groupBy("chosen", "products")
        .agg(F.sum("count").alias("count"))
    )
