"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Documents with identical shingle sets are collapsed to one representative.
2. An inverted index over sketch values finds overlapping documents. Each posting list is keyed by a
   value and its successor in the sketch, so one common phrase is not enough to pair documents.
   Similar documents share many lists, so each can safely be pruned from its longest (boilerplate).
3. Documents connected by posting lists form a neighbourhood, compared in tiles of bounded size:
   overlaps generate candidates, the union sketch filters them and the full sets verify them.
   A tile emits only edges that merge components, never all pairs.
4. A large neighbourhood is first compared against one of its blocks, which resolves a dense cluster
   of near-duplicates in linear time. Each document is then compared only with blocks that share one
   of its posting lists across components, so long overlap chains take linear, not quadratic, time.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wayfold.llm.bottom_k import BottomK
from wayfold.llm.corpus import deduplicate_by_id, materialise_and_release_shuffle
from wayfold.llm.textarrays import with_computed_columns
from wayfold.scale.graphs import connected_components
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small, lookup_join

# Fixed per-document overhead in a tile, measured in shingles.
_DOCUMENT_LOAD = 1000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 128,
    block_load: int = 500_000,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each document is a set of shingles of ``shingle_words`` words, split on ASCII whitespace with
    A-Z lowercased; shorter texts form a single shingle. Documents with a Jaccard similarity of at
    least ``threshold`` share an edge. ``component_id`` is the minimum id in the connected component
    and ``kept`` flags that document. Each task holds about twice ``block_load`` shingles.

    Null and blank texts have no shingles or edges; long texts are never truncated. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are kept, with no edges and a
    null component. Other columns are ignored. Empty input returns an empty result.
    """
    minhash = BottomK(shingle_words, threshold, sketch_size)
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    sketch_schema = "n_shingles bigint, digest binary, sketch array<bigint>"
    sketches = with_computed_columns(
        texts, minhash.describe, sketch_schema, "text"
    ).drop("text")
    sketches = materialize(sketches, "sketches")

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_edges = materialize(
        _link_to_min_doc_id(valid_sketches, "digest"), "copies"
    )
    duplicate_ids = broadcast_if_small(
        duplicate_edges.select(F.col("src").alias("doc_id"))
    )
    inverted_index = materialise_and_release_shuffle(
        _build_inverted_index(
            valid_sketches.join(duplicate_ids, "doc_id", "left_anti"), minhash
        ),
        "lists",
    )
    members = (
        connected_components(_link_to_min_doc_id(inverted_index, "entry"))
        .toDF("doc_id", "neighbourhood")
        .join(valid_sketches.select("doc_id", "n_shingles"), "doc_id")
    )
    members = materialise_and_release_shuffle(
        texts.join(members, "doc_id"), "neighbourhoods"
    )

    edges = _find_verified_edges(members, inverted_index, minhash, block_load)
    components = connected_components(edges.union(duplicate_edges))
    min_ids = components.groupBy("root").agg(F.min("node").alias("least"))
    clusters = lookup_join(components, min_ids, ["root"]).withColumnRenamed(
        "node", "doc_id"
    )
    return (
        sketches.join(clusters, "doc_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, with all columns unchanged."""
    duplicate_ids = (
        cluster_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(
        materialise_and_release_shuffle(duplicate_ids, "near-duplicates")
    )
    return deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "left_anti")


def _link_to_min_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Return edges from each document to the minimum id with the same key, without self-loops."""
    min_ids = df.groupBy(key).agg(F.min("doc_id").alias("dst"))
    edges = lookup_join(df.select(key, F.col("doc_id").alias("src")), min_ids, [key])
    return edges.filter("src != dst").select("src", "dst")


def _build_inverted_index(sketches: DataFrame, minhash: BottomK) -> DataFrame:
    """Return ``entry, doc_id`` postings such that any two similar documents share an entry.

    Uses prefix filtering: if two documents share ``n`` entries, the rarest of them is not among the
    ``n - 1`` most frequent entries of either.
    """
    successor = F.get("sketch", F.col("pos") + 1)
    postings = sketches.select("*", F.posexplode("sketch")).select(
        "doc_id", F.xxhash64("col", successor).alias("entry")
    )
    entry_counts = postings.groupBy("entry").count().filter("count > 1")
    # For two small sets, each shingle in only one of them invalidates at most two entries.
    small_set_bound = F.floor((2 * minhash.threshold - 1) * F.col("n_shingles")) - 1
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "entry")
    return (
        lookup_join(postings, entry_counts, ["entry"])
        .join(sketches.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(
            F.col("place")
            >= F.least(small_set_bound, F.lit(minhash.least_shared_entries()))
        )
        .select("entry", "doc_id")
    )


def _find_verified_edges(
    members: DataFrame, inverted_index: DataFrame, minhash: BottomK, block_load: int
) -> DataFrame:
    """Return edges that yield the same components as all similar pairs in each neighbourhood."""

    def count_blocks(condition: Column) -> Column:
        load = F.when(condition, F.col("n_shingles") + _DOCUMENT_LOAD).otherwise(0)
        return F.least(F.ceil(F.sum(load) / block_load), F.count_if(condition))

    def compare_blocks(meetings: DataFrame) -> DataFrame:
        tiles = _tiles(members.select("doc_id", "text").join(meetings, "doc_id"))
        schema = "src bigint, dst bigint"
        return materialise_and_release_shuffle(
            tiles.applyInArrow(lambda tile: minhash.spanning_links(tile), schema),
            "links",
        )

    doc_hash = F.xxhash64("doc_id")
    ids = members.drop("text")
    block_counts = ids.groupBy("neighbourhood").agg(
        count_blocks(F.lit(True)).alias("n_blocks")
    )
    ids = materialize(lookup_join(ids, block_counts, ["neighbourhood"]), "blocks")
    first_pass_cols = {"block": F.pmod(doc_hash, "n_blocks"), "component": ids.doc_id}
    edges = compare_blocks(_pair_with_first_block(ids.withColumns(first_pass_cols)))
    # Up to two blocks fit in a single tile, so those neighbourhoods are already fully compared.
    large_groups = ids.filter("n_blocks > 2").drop("n_blocks")
    if large_groups.isEmpty():
        return edges

    large_groups = large_groups.join(
        connected_components(edges).toDF("doc_id", "root"), "doc_id", "left"
    )
    large_groups = large_groups.withColumn("component", F.coalesce("root", "doc_id"))
    largest_components = (
        large_groups.groupBy("neighbourhood", "component")
        .count()
        .groupBy("neighbourhood")
        .agg(F.max(F.struct("count", "component"))["component"].alias("core"))
    )
    large_groups = materialize(
        lookup_join(large_groups, largest_components, ["neighbourhood"]), "cores"
    )
    in_core = F.col("component") == F.col("core")
    block_counts = large_groups.groupBy("neighbourhood").agg(
        count_blocks(~in_core).alias("n_open"), count_blocks(in_core).alias("n_core")
    )
    core_block = F.col("n_open") + F.pmod(doc_hash, "n_core")
    block = F.when(in_core, core_block).otherwise(F.pmod(doc_hash, "n_open"))
    unresolved = lookup_join(
        large_groups, block_counts.filter("n_open > 0"), ["neighbourhood"]
    ).select(
        "doc_id",
        "neighbourhood",
        "component",
        block.alias("block"),
        in_core.alias("in_core"),
    )
    pairings = _pair_by_posting_lists(
        materialize(unresolved, "unsettled"), inverted_index
    )
    return edges.union(
        compare_blocks(materialise_and_release_shuffle(pairings, "meetings"))
    )


def _pair_with_first_block(doc_blocks: DataFrame) -> DataFrame:
    """Return one row per document and ``partner`` block, pairing block 0 with every other block."""
    n_partners = F.when(F.col("block") == 0, F.col("n_blocks")).otherwise(1)
    pairings = doc_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return pairings.filter("partner != block OR n_blocks = 1")


def _pair_by_posting_lists(
    doc_blocks: DataFrame, inverted_index: DataFrame
) -> DataFrame:
    """Pair each document with every ``partner`` block that shares a posting list across components.

    Blocks of the core (the largest component) are paired only with documents outside it, so a dense
    cluster is never compared with itself.
    """
    postings = inverted_index.join(broadcast_if_small(doc_blocks), "doc_id")
    eligible_core_flags = F.when(F.col("in_core"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    partners = (
        postings.groupBy("entry", "in_core", F.col("block").alias("partner"))
        .agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
        .withColumn("in_core", F.explode(eligible_core_flags))
    )
    return (
        lookup_join(postings, partners, ["entry", "in_core"])
        .filter("component != least OR component != greatest")
        .select("doc_id", "neighbourhood", "component", "block", "partner")
        .distinct()
    )


def _tiles(meetings: DataFrame) -> GroupedData:
    """Group documents into tiles by neighbourhood and unordered ``block``/``partner`` pair."""
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tiled = meetings.select(
        "neighbourhood",
        low.alias("low"),
        high.alias("high"),
        "doc_id",
        "component",
        "text",
    )
    return tiled.groupBy("neighbourhood", "low", "high")
