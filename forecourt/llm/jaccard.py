"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping built on it.

1. Documents with identical shingle sets are duplicates, represented by the smallest ``doc_id``.
2. Representatives that may be similar to another are grouped into candidate families (see ``families``).
3. Each family is compared in size-banded tiles, using a bitmap bound and then exact intersection (see ``tiles``).

A text that is null or has no words has an empty set and never matches. Each input row produces one output row. Rows
that share an ID are treated as one document, linked through any of their texts. A row with a null ID never matches
and gets a null result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import families, tiles
from forecourt.llm.components import connected_components, with_component
from forecourt.llm.shingles import SimilarityConfig
from forecourt.llm.tables import select_id_and_text, materialize, prefilter_by_doc_id
from forecourt.runtime import staging_scope

_DIGEST_COLUMNS = ["set_key", "set_check", "n_shingles"]


@dataclass(frozen=True)
class TaskSizes:
    """Approximate number of shingles a task keeps in memory at once. These settings do not affect results."""

    shard_tokens: int = 2**21
    slice_weight: int = 2**20


@dataclass(frozen=True)
class Join:
    """Result of a similarity join. Pairs of documents with identical shingle sets are implied rather than listed.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``representative``. ``links`` has one row per similar pair
    of representatives: ``doc_id``, the larger ``other_id``, and the sizes of their ``intersection`` and ``union``.
    """

    members: DataFrame
    links: DataFrame


def _find_members_and_candidates(
    docs: DataFrame, rule: SimilarityConfig, sizes: TaskSizes
) -> tuple[DataFrame, DataFrame]:
    """Return each row's representative, and the text and family of each representative in a candidate family."""
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    sets = materialize(families.describe_sets(texts, rule))
    first_doc = F.min(F.struct("doc_id", "text_hash")).alias("first")
    distinct_sets = materialize(
        sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(_DIGEST_COLUMNS)
        .agg(first_doc)
    )
    representative = F.when(
        F.isnotnull("doc_id"), F.coalesce("first.doc_id", "doc_id")
    ).alias("representative")
    members = sets.join(distinct_sets, _DIGEST_COLUMNS, "left").select(
        "doc_id", "n_shingles", representative
    )

    candidate_sets = distinct_sets.join(
        families.find_candidate_families(texts, sets, rule, sizes.shard_tokens),
        "set_key",
    )
    candidates = materialize(candidate_sets.select("first.*", "n_shingles", "family"))
    return members, materialize(
        prefilter_by_doc_id(texts, candidates)
        .join(candidates, ["doc_id", "text_hash"])
        .distinct()
    )


def _build_tiling(
    candidates: DataFrame, rule: SimilarityConfig, sizes: TaskSizes
) -> tiles.Tiling:
    return tiles.Tiling(
        candidates.withColumn("group", F.lit(None).cast("long")),
        rule,
        sizes.slice_weight,
    )


def _find_spanning_edges(
    candidates: DataFrame, rule: SimilarityConfig, sizes: TaskSizes
) -> DataFrame:
    """Return enough edges to preserve the connected components, avoiding all-pairs comparison in large clusters."""
    tiling = _build_tiling(candidates, rule, sizes)
    if not tiling.is_crowded():
        return tiling.links(every_link=False).select("doc_id", "other_id")
    initial_components = connected_components(
        tiling.tree_links().select("doc_id", "other_id")
    )
    labelled = with_component(candidates, "doc_id", initial_components, "component")
    weights = labelled.groupBy("component").agg(F.sum(tiles.weight()).alias("weight"))
    large_components = weights.filter(
        F.col("weight") >= sizes.slice_weight / 4
    ).selectExpr("component", "component AS group")
    grouped_tiling = tiles.Tiling(
        labelled.join(materialize(large_components), "component", "left"),
        rule,
        sizes.slice_weight,
    )
    return (
        grouped_tiling.links(every_link=False)
        .select("doc_id", "other_id")
        .union(initial_components)
    )


def similarity_join(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> Join:
    """Find all similar pairs of distinct shingle sets.

    The output can grow quadratically, so use ``near_duplicate_groups`` if only the groups are needed.
    """
    with staging_scope(docs.sparkSession):
        members, candidates = _find_members_and_candidates(docs, rule, sizes)
        links = _build_tiling(candidates, rule, sizes).links(every_link=True)
        return Join(materialize(members, result=True), materialize(links, result=True))


def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component."""
    with staging_scope(docs.sparkSession):
        members, candidates = _find_members_and_candidates(docs, rule, sizes)
        edges = _find_spanning_edges(candidates, rule, sizes).union(
            members.select("doc_id", "representative")
        )
        groups = with_component(
            members, "doc_id", connected_components(edges), "component_id"
        )
        return materialize(groups.drop("representative"), result=True)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, breaking ties by the smallest text."""
    duplicate_ids = (
        near_duplicate_groups(docs, rule)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id")
    )
    canonical_rows = rows.dropna(subset="doc_id").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    ranked = canonical_rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return (
        ranked.filter("number = 1")
        .select("row.*")
        .union(docs.filter(F.isnull("doc_id")))
    )
