"""Find and cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

With shingles ordered by ascending document frequency, two distinct sets that meet the threshold share at least
two shingles in their short *prefixes*. This overlap join uses the size-aware algorithm of Deng, Tao and Li,
"Overlap Set Similarity Joins with Theoretical Guarantees" (2018): small prefixes enumerate their 2-subsets and
join on them, large prefixes probe the posting lists of their shingles, and a cost model picks the size boundary.
Candidate pairs are filtered by overlap bounds, then verified against their full shingle sets.

Three optimisations keep the work proportional to the corpus size without introducing false negatives:

- Identical sets are deduplicated before the join.
- Sets with too many shingles that occur in no other set are pruned.
- When only components are needed, the members of a long posting list are first compared with a pivot, its most
  typical member. Sets connected by that pass are never paired again, so a large cluster of near duplicates
  costs only a few comparisons per set.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.documents import DOCUMENT_KEY, select_texts, with_struct_fields
from waybill.llm.shingles import (
    PARITY_WORDS,
    SUMMARY_TYPE,
    FULL_SET_TYPE,
    set_summaries,
    whole_sets,
)
from waybill.llm.text import chunked_udf
from waybill.operators.components import connected_components
from waybill.operators.dedup import deduplicate_keep_first, deduplicate_keep_min
from waybill.operators.joins import null_safe_join
from waybill.sources.scratch import Scratch, stage

THRESHOLD = Fraction(4, 5)

# Members of posting lists longer than this are compared with the list's pivot first.
LONG_LIST = 8

# Maximum prefix length considered when choosing the size boundary.
MAX_BOUNDARY = 256


class SimilarPairs(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets are represented by their minimum id.

    ``pairs`` holds ``doc_id``, a greater ``other_doc_id`` and ``similarity`` for each similar pair of
    representatives. ``membership`` maps each ``doc_id`` to its ``representative_id``.
    """

    pairs: DataFrame
    membership: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: Fraction = THRESHOLD, shingle_words: int = 5
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets that are linked, as defined in ``near_duplicate_components``.

    Exact duplicates add no pairs. A cluster of mutually similar documents produces a quadratic number of
    pairs, so prefer ``near_duplicate_components`` when only the clusters are needed.

    Rows with a null id or no words are excluded from both outputs, and duplicate rows count once. An id with
    several texts has one representative per text, and its pairs report the maximum similarity. Empty input
    produces empty outputs.
    """
    threshold = _validate_threshold(threshold)
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        summaries, sets, entries = _build_prefix_index(
            docs, threshold, shingle_words, scratch
        )
        links = _find_cross_cluster_links(
            entries.withColumn("cluster", F.col("doc_id")), sets, threshold, scratch
        )
        id_cols = ("doc_id", "other_doc_id")
        pairs = (
            links.groupBy(F.least(*id_cols), F.greatest(*id_cols))
            .agg(F.max("similarity"))
            .toDF(*id_cols, "similarity")
        )
        return SimilarPairs(
            stage(pairs, "pairs"),
            stage(_assign_representatives(summaries).distinct(), "membership"),
        )


def near_duplicate_components(
    docs: DataFrame, threshold: Fraction = THRESHOLD, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``, which
    must exceed 1/2. Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and long texts are never truncated.

    Texts that are null or have no words produce no links. Rows with the same id are all returned and share
    their links. Rows with a null id are not matched and get a null component. Empty input produces empty output.
    """
    threshold = _validate_threshold(threshold)
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        summaries, sets, entries = _build_prefix_index(
            docs, threshold, shingle_words, scratch
        )
        pivot_links = _links(_pair_with_pivots(entries), sets, threshold).drop(
            "similarity"
        )
        clusters = connected_components(pivot_links).toDF("doc_id", "root")
        clustered = entries.join(clusters, "doc_id", "left").withColumn(
            "cluster", F.coalesce("root", "doc_id")
        )
        links = _find_cross_cluster_links(clustered, sets, threshold, scratch).drop(
            "similarity"
        )

        roots = connected_components(
            clusters.union(links).union(_assign_representatives(summaries))
        ).toDF("doc_id", "root")
        components = summaries.join(roots, "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )
        return stage(components, "components")


def drop_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per component of ``near_duplicate_components``: the minimum row for its minimum id.

    All rows with a null id are retained.
    """
    components = near_duplicate_components(docs, threshold, shingle_words)
    duplicate_ids = components.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    unique_docs = deduplicate_keep_min(docs.where(F.isnotnull("doc_id")), ["doc_id"])
    return docs.where(F.isnull("doc_id")).unionByName(
        unique_docs.join(duplicate_ids, "doc_id", "left_anti")
    )


def cheapest_boundary(
    sets: np.ndarray, comparisons: np.ndarray, cooccurrence_rate: float
) -> int:
    """Return the maximum prefix length that should enumerate subsets instead of scanning posting lists.

    ``sets`` holds the number of sets per prefix length, and ``comparisons`` the number of postings they would
    scan. Both strategies cost one row per block plus one step per comparison in it. ``cooccurrence_rate`` is
    the fraction of candidates in one posting list that also appear in a second, and so in that subset's block.
    """
    lengths = np.arange(len(sets))
    scan_cost = sets * lengths + comparisons
    enumeration_cost = (
        (sets * lengths + cooccurrence_rate * comparisons) * (lengths - 1) / 2
    )
    return int(np.argmin(np.cumsum(enumeration_cost - scan_cost)))


def _validate_threshold(threshold: Fraction | float) -> Fraction:
    exact = Fraction(str(threshold))
    if not Fraction(1, 2) < exact <= 1:
        raise ValueError("threshold must be over 1/2 and at most 1")
    return exact


def _build_prefix_index(
    docs: DataFrame, threshold: Fraction, shingle_words: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage and return the per-row summaries, the distinct candidate sets and their prefix entries."""
    texts = select_texts(docs)
    summaries = scratch.stage(_summarize_shingle_sets(texts, threshold, shingle_words))
    candidates = scratch.stage(
        _select_candidate_sets(_filter_eligible(summaries), threshold)
    )
    sets = scratch.stage(_build_full_sets(texts, candidates, shingle_words))
    return summaries, sets, scratch.stage(_build_prefix_entries(sets, threshold))


def _find_cross_cluster_links(
    entries: DataFrame, sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Run the size-aware join to find all links between sets whose ``entries`` are in different clusters."""
    prefixes = scratch.stage(
        _prune_prefixes(entries).join(sets.select("set_id", "parities"), "set_id")
    )
    return _links(
        _find_candidate_pairs(prefixes, _choose_size_boundary(prefixes), threshold),
        sets,
        threshold,
    )


def _filter_eligible(summaries: DataFrame) -> DataFrame:
    return summaries.where(F.isnotnull("doc_id") & (F.col("size") > 0))


def _assign_representatives(summaries: DataFrame) -> DataFrame:
    """Map each eligible row to the minimum id with the same shingle set."""
    eligible = _filter_eligible(summaries)
    representatives = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative_id")
    )
    return null_safe_join(eligible, representatives, ["fingerprint"]).select(
        "doc_id", "representative_id"
    )


def _ratio_at_least(part: Column, share: Fraction, total: Column) -> Column:
    return part * share.denominator >= total * share.numerator


def _summarize_shingle_sets(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Summarize each row's shingle set and assign a ``set_id``, which is stable only once the result is staged.

    The screened fraction exceeds the fraction of unshared shingles that a set can have and still meet the
    threshold, so screening detects most sets that have no match.
    """
    summary_udf = chunked_udf(
        partial(set_summaries, shingle_words, 5 / 3 * float(1 - threshold)),
        SUMMARY_TYPE,
    )
    return (
        with_struct_fields(texts, summary_udf("text"))
        .drop("text")
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _select_candidate_sets(eligible: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate the sets and prune those whose screened shingles alone rule out any match."""
    distinct_sets = deduplicate_keep_first(
        eligible, ["fingerprint"], [F.col("doc_id"), F.col("set_id")]
    )
    unshared_counts = (
        distinct_sets.select("set_id", F.explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .where(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    is_candidate = _ratio_at_least(
        F.col("size") - F.coalesce("private", F.lit(0)), threshold, F.col("size")
    )
    return (
        distinct_sets.join(unshared_counts, "set_id", "left")
        .where(is_candidate)
        .select(*DOCUMENT_KEY, "set_id", "size")
    )


def _build_full_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Build the full shingle sets for ``candidates``. Deduplication and the join share one shuffle of the texts."""
    full_set_udf = chunked_udf(partial(whole_sets, shingle_words), FULL_SET_TYPE)
    candidate_texts = deduplicate_keep_first(
        texts, DOCUMENT_KEY, [F.col("doc_id")]
    ).join(candidates, list(DOCUMENT_KEY))
    return with_struct_fields(candidate_texts, full_set_udf("text")).drop(
        "text", "version"
    )


def _build_prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's shared shingles that could be among the two rarest in its overlap with a similar set.

    For such a shingle, the overlap is bounded by the shingle itself, one rarer shingle and all more frequent
    ones. That bound meets the threshold only for sets of at most ``max_partner`` shingles.
    """
    postings = sets.select(
        "set_id", "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), "shingle"
    )
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_overlap = F.row_number().over(frequency_window).cast("long") + 1
    max_size_sum = F.floor(
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    )
    return (
        null_safe_join(postings, shared_shingles, ["shingle"])
        .withColumn("max_partner", max_size_sum - F.col("size"))
        .withColumn(
            "typicality", F.sum(F.log("holders")).over(full_set_window) / F.col("size")
        )
        .where(_ratio_at_least(F.col("max_partner"), threshold, F.col("size")))
        .drop("holders")
    )


def _pair_with_pivots(entries: DataFrame) -> DataFrame:
    """Pair the members of each long posting list with its pivot, the member whose shingles are most frequent."""
    pivots = (
        entries.groupBy("shingle")
        .agg(
            F.count("*").alias("members"),
            F.max(F.struct("typicality", "set_id", "size")).alias("typical"),
        )
        .where(F.col("members") > LONG_LIST)
        .select(
            "shingle",
            F.col("typical.set_id").alias("other_id"),
            F.col("typical.size").alias("other_size"),
        )
    )
    is_candidate = (F.col("set_id") != F.col("other_id")) & (
        F.col("other_size") <= F.col("max_partner")
    )
    return (
        null_safe_join(entries, pivots, ["shingle"], where=is_candidate)
        .select("set_id", "other_id")
        .distinct()
    )


def _is_indexed() -> Column:
    """Check whether an entry applies when its set is the smaller of a pair. Only these are indexed; all entries probe."""
    return F.col("max_partner") >= F.col("size")


def _passes_size_filter() -> Column:
    return (F.col("other_size") <= F.least("size", "max_partner")) & (
        F.col("size") <= F.col("other_max_partner")
    )


def _prune_prefixes(entries: DataFrame) -> DataFrame:
    """Prune each ``prefix`` to the posting lists that may yield a new link, and count its comparisons as ``meetings``.

    ``is_insider`` flags the members of a list's largest cluster, which need not be compared with each other.
    """
    cluster_stats = entries.groupBy("shingle", "cluster").agg(
        F.count_if(_is_indexed()).alias("listed"),
        F.min(F.when(_is_indexed(), F.col("size"))).alias("size"),
        F.max(F.when(_is_indexed(), F.col("max_partner"))).alias("max_partner"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.count("*").alias("clusters"),
        F.sum("listed").alias("listed"),
        F.max(F.struct("listed", "cluster")).alias("main"),
        F.min("size").alias("other_size"),
        F.max("max_partner").alias("other_max_partner"),
    )
    in_main_cluster = F.col("cluster") == F.col("main.cluster")
    entry = F.struct("max_partner", "shingle", in_main_cluster.alias("is_insider"))
    comparisons = F.col("listed") - F.when(
        in_main_cluster, F.col("main.listed")
    ).otherwise(0)
    return (
        null_safe_join(
            entries,
            shingle_stats.where(F.col("clusters") > 1),
            ["shingle"],
            where=_passes_size_filter(),
        )
        .where(_is_indexed() | (comparisons > 0))
        .groupBy("set_id", "cluster", "size")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("prefix"),
            F.sum(comparisons).alias("meetings"),
        )
        .where(F.array_size("prefix") >= 2)
    )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the size boundary with the lowest estimated cost.

    The co-occurrence rate is estimated as how often sets that share their rarest entry also share the next one.
    """
    set_counts, comparisons = np.zeros((2, MAX_BOUNDARY + 1))
    by_length = prefixes.where(F.array_size("prefix") <= MAX_BOUNDARY).groupBy(
        F.array_size("prefix")
    )
    for length, n_sets, n_comparisons in by_length.agg(
        F.count("*"), F.sum("meetings")
    ).collect():
        set_counts[length], comparisons[length] = n_sets, n_comparisons

    rarest, second_rarest = (
        F.element_at("prefix.shingle", position) for position in (-1, -2)
    )
    count = F.col("count").cast("double")
    [cooccurrence_rate] = (
        prefixes.groupBy(rarest.alias("rarest"), second_rarest)
        .count()
        .groupBy("rarest")
        .agg(
            F.sum(count * (count - 1)).alias("twice"),
            (F.sum(count) * (F.sum(count) - 1)).alias("once"),
        )
        .agg(F.try_divide(F.sum("twice"), F.sum("once")))
        .first()
    )
    return cheapest_boundary(set_counts, comparisons, cooccurrence_rate or 0.0)


def _find_candidate_pairs(
    prefixes: DataFrame, boundary: int, threshold: Fraction
) -> DataFrame:
    """Return cross-cluster candidate pairs whose prefixes share at least two shingles, with the larger set first.

    Sets are joined on blocking keys. Two small sets match on the block of a 2-subset, which counts as two shared
    shingles. Each shingle also has a block of the large sets containing it, probed by all sets, and a block of
    the small ones, probed only by large sets. Entries in a list's largest cluster are indexed separately and
    probe only the entries outside it.
    """
    is_small = F.array_size("prefix") <= boundary
    entries = prefixes.select(
        "*", is_small.alias("is_small"), F.posexplode("prefix").alias("place", "entry")
    )
    small = entries.where("is_small")
    large = entries.where(~F.col("is_small"))

    def assign_blocks(df: DataFrame, key_suffix: Column, n_shared: int) -> DataFrame:
        block_key = F.xxhash64("entry.shingle", key_suffix).alias("block")
        set_cols = ("set_id", "cluster", "size", "entry.max_partner", "parities")
        return df.select(
            block_key, "entry.is_insider", *set_cols, F.lit(n_shared).alias("shared")
        )

    rarer_shingle = F.explode(
        F.slice("prefix.shingle", F.col("place") + 2, F.lit(boundary))
    )
    subsets = assign_blocks(small.withColumn("rarer", rarer_shingle), F.col("rarer"), 2)
    probes = subsets.union(assign_blocks(entries, F.lit(False), 1)).union(
        assign_blocks(large, F.lit(True), 1)
    )
    sides_to_probe = F.when(F.col("is_insider"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    indexed = (
        subsets.union(assign_blocks(entries, F.col("is_small"), 1))
        .where(_is_indexed())
        .drop("shared")
        .toDF(
            "block",
            "side",
            "other_id",
            "other_cluster",
            "other_size",
            "other_max_partner",
            "other_parities",
        )
    )

    size_sum = F.col("size") + F.col("other_size")
    hamming_distance = sum(
        F.bit_count(F.expr(f"parities[{n}] ^ other_parities[{n}]"))
        for n in range(PARITY_WORDS)
    )
    is_candidate = (
        (F.col("cluster") != F.col("other_cluster"))
        & _passes_size_filter()
        & (
            (F.col("size") > F.col("other_size"))
            | (F.col("set_id") > F.col("other_id"))
        )
        & _ratio_at_least(
            size_sum - hamming_distance, threshold, size_sum + hamming_distance
        )
    )
    return (
        probes.withColumn("side", F.explode(sides_to_probe))
        .join(indexed, ["block", "side"])
        .where(is_candidate)
        .groupBy("set_id", "other_id")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= 2)
        .drop("shared")
    )


def _links(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate ``pairs`` against their full sets and return the document ids and similarity of each match."""
    sets = sets.select("set_id", "doc_id", "size", "shingles")
    other_sets = sets.toDF("other_id", "other_doc_id", "other_size", "other_shingles")
    overlap = F.array_size(F.array_intersect("shingles", "other_shingles")).cast("long")
    size_sum = F.col("size") + F.col("other_size")
    is_similar = _ratio_at_least(overlap, threshold / (1 + threshold), size_sum)
    matches = null_safe_join(
        null_safe_join(pairs, sets, ["set_id"]),
        other_sets,
        ["other_id"],
        where=is_similar,
    )
    return matches.select(
        "doc_id", "other_doc_id", (overlap / (size_sum - overlap)).alias("similarity")
    )
