"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

If A is the text-by-shingle incidence matrix, A times its transpose gives all pairwise intersection
sizes. Nearly all pairs fall below the threshold, so they are pruned using bounds on the set sizes:

1. Texts are written in chunks of rows (slabs) by the task that reads them, and are never shuffled.
   Identical texts are deduplicated by digest. Each slab's shingle counts are aggregated by column
   block, which returns a one-byte corpus-wide frequency level for each shingle.
2. Prefix filtering: at threshold t, a set of size n shares at least t * n shingles with any match,
   including one of its n - t * n + 1 rarest. Texts that share none of those are pruned.
3. The remaining rows are partitioned into strips of bounded size, co-locating near duplicates. A
   tile (a pair of strips) is kept only if the strips share a rare shingle in sets of compatible
   sizes.
4. Each tile is multiplied in one task, which keeps the pairs that meet the threshold. Each pair
   belongs to only one tile, and a very large group of near duplicates is spread over many tiles.

When link counts are not needed, each large group is first compared with its most typical text (the
hub). Tiles among the texts connected this way cannot change the components, so they are skipped.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    mode,
    monotonically_increasing_id,
    nvl,
    octet_length,
    pmod,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from quayside.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_binary,
    split_batches,
    expand_ranges,
    unpack_binary,
)
from quayside.llm.clusters import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    label_components,
    find_component_roots,
)
from quayside.llm.columns import (
    select_id_and_text,
    wrap_with_row_key,
    salted_left_join,
    num_splits,
    row_key,
    drop_rows_by_key,
)
from quayside.llm.sparse import overlap_counts
from quayside.llm.words import Hashes, distinct, hash_ngrams, hash_whitespace_tokens
from quayside.operators.ordered import with_running_sum
from quayside.operators.skew import broadcast_if_small, get_shuffle_partitions
from quayside.storage import ScratchSpace, materialize

SLAB_BYTES = 6 * 2**20

# Per-row overhead in a slab, excluding the text: mostly the digest and numeric fields.
_ROW_BYTES = 64

# Slabs are hashed to buckets, and each task reads a whole bucket. Extra buckets reduce collisions.
_BUCKETS_PER_CHUNK = 2

# Small strips increase parallelism, but each row is shuffled once per strip in its group. Beyond a
# few strips, the strip size grows instead, up to what fits in a task.
STRIP_ROWS = 256
_FINE_STRIPS = 16
_MAX_STRIP_ROWS = 1536
_STRIP_SHINGLES_PER_ROW = 512

_HASH_BATCH_BYTES = 2**19
_LEVELS_PER_DOUBLING = 6


def jaccard_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Find connected components of documents with shingle Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.
    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    component) and, if ``count_links`` is set, ``n_links`` (the number of directly linked rows).
    Counting links compares all pairs in a near-duplicate group and does not affect the components.

    A text shorter than ``shingle_words`` words yields one shingle. Null, empty or blank texts have
    no shingles or links, and long texts are not truncated. Duplicate rows link to each other, but
    sharing an id alone does not link rows. Rows with null ids link normally; ``component_id`` is
    null only if the component has no other id. Other columns are ignored, and empty input returns
    no rows.
    """
    labelled = _assign_components(documents, shingle_words, threshold, count_links)
    result = labelled.select("doc_id", "n_shingles", "component_id", "n_links")
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`jaccard_components`.

    All columns are preserved. If several rows tie for that id, including exact duplicates, only one
    is kept. Texts without words are always kept.
    """
    labelled = _assign_components(
        documents, shingle_words, threshold, count_links=False
    )
    linked = labelled.where(col("n_links") > 0)
    min_id_rows = linked.where("kept")
    tied_roots = min_id_rows.groupBy("root").count().where(col("count") > 1)
    tied = (
        min_id_rows.join(tied_roots, "root", "semi")
        .select("row_key", "root")
        .distinct()
    )
    duplicate_keys = linked.where(~col("kept")).select("row_key")
    if tied_roots.isEmpty():
        return drop_rows_by_key(documents, duplicate_keys)
    tied_rows = wrap_with_row_key(documents).join(broadcast_if_small(tied), "row_key")
    untied_rows = drop_rows_by_key(
        documents, duplicate_keys.union(tied.select("row_key"))
    )
    return untied_rows.union(tied_rows.dropDuplicates(["root"]).select("row.*"))


def _assign_components(
    documents: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Label rows by component. Without ``count_links``, ``n_links`` only flags linked rows."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    documents = select_id_and_text(documents)
    has_words = col("text").rlike(r"[^\x20\x09-\x0D]")
    with ScratchSpace(documents.sparkSession, "jaccard") as scratch:
        key = when(has_words, _text_key()).alias("key")
        texts = _store_in_chunks(
            documents.select("doc_id", row_key(), key, "text"), scratch
        )
        sets = _build_shingle_sets(
            texts.where(isnotnull("key")), shingle_words, bound, scratch
        )
        links = scratch.table(
            _find_similar_sets(sets, bound, count_links, scratch), "findings"
        )
        rows = texts.select("doc_id", "row_key", "key")
        nodes = sets.select("key", "node", "copies", "lowest_id", "size")
        labelled = label_components(rows, "doc_id", nodes, links, scratch)
        result = labelled.withColumn("n_shingles", zeroifnull("size")).drop(
            "key", "size"
        )
        return materialize(result, "jaccard-components")


def _text_key() -> Column:
    return unhex(sha2("text", 256))


def _store_in_chunks(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign ``node`` ids and store rows bucketed by ``slab``, a chunk of an input partition."""
    texts = texts.withColumns(
        {"split": spark_partition_id(), "bytes": octet_length("text")}
    )
    parts = num_splits(F.sum("bytes") + count("*") * _ROW_BYTES, SLAB_BYTES)
    splits = scratch.table(texts.groupBy("split").agg(parts.alias("parts")), "splits")
    num_slabs, max_parts = (
        n or 1 for n in splits.agg(F.sum("parts"), F.max("parts")).first()
    )
    # The input may be partitioned differently when recomputed, which only affects slab sizes.
    part = pmod(xxhash64("node"), nvl("parts", lit(max_parts)))
    chunked = (
        texts.withColumn("node", monotonically_increasing_id())
        .join(broadcast_if_small(splits), "split", "left")
        .withColumn("slab", col("split").cast("long") * max_parts + part)
        .drop("split", "parts")
    )
    return scratch.bucketed_table(
        chunked, "texts", "slab", _BUCKETS_PER_CHUNK * num_slabs
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, bound: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct text's set ``size``, with ``shingles`` and ``rare`` for candidates."""
    representatives = texts.groupBy("key", "bytes").agg(
        F.min("node").alias("node"),
        min_by("slab", "node").alias("slab"),
        count("*").alias("copies"),
        F.min("doc_id").alias("lowest_id"),
    )
    representatives = scratch.table(representatives.drop("key"), "originals")
    total_bytes = representatives.agg(F.sum("bytes")).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / SLAB_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def cogroup_by_slab(df: DataFrame) -> PandasCogroupedOps:
        by_slab = texts.select("slab", "node", "key", "text").groupBy("slab")
        return by_slab.cogroup(df.groupBy("slab"))

    counts = cogroup_by_slab(representatives.select("slab", "node")).applyInArrow(
        lambda slab, nodes: _count_shingles(
            _select_representatives(slab, nodes), shingle_words, num_blocks
        ),
        "slab long, block int, columns binary, counts binary",
    )
    levels = (
        counts.repartitionById(min(num_blocks, get_shuffle_partitions(texts)), "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _shingle_frequency_levels(block),
            "slab long, block int, levels binary",
        )
    )
    metadata = scratch.table(levels, "levels").unionByName(
        representatives.drop("bytes"), allowMissingColumns=True
    )
    sets = cogroup_by_slab(metadata).applyInArrow(
        lambda slab, metadata: _build_bounded_sets(
            slab, metadata, shingle_words, bound
        ),
        "key binary, copies long, lowest_id long, node long, size long, shingles binary, "
        "rare array<long>",
    )
    return scratch.table(sets, "sets")


def _select_representatives(slab: pa.Table, representatives: pa.Table) -> pa.Table:
    """Deduplicate a slab by selecting the rows listed in ``representatives``, in that order."""
    return slab.take(pc.index_in(representatives["node"], slab["node"]))


def _hash_shingles(slab: pa.Table, shingle_words: int) -> Hashes:
    if not len(slab):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    batch_hashes = [
        distinct(
            *hash_ngrams(
                *hash_whitespace_tokens(batch["text"]), shingle_words, short=True
            )
        )
        for batch in split_batches(slab.to_batches(), _HASH_BATCH_BYTES)
    ]
    return tuple(np.concatenate(column) for column in zip(*batch_hashes))


def _count_shingles(slab: pa.Table, shingle_words: int, num_blocks: int) -> pa.Table:
    """Compute each shingle's document frequency in a slab, sorted by hash and grouped by block.

    The high 32 bits of a hash select the block, and only the low 32 bits are shuffled. Collisions
    inflate a shingle's frequency equally for all texts, so the frequency ordering stays valid.
    """
    shingles, counts = np.unique(
        _hash_shingles(slab, shingle_words)[0], return_counts=True
    )
    block_ids = (shingles >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)
    used_blocks, lengths = np.unique(block_ids.astype(np.int32), return_counts=True)
    return pa.table(
        {
            "slab": np.repeat(slab["slab"][:1].to_numpy(), len(used_blocks)),
            "block": used_blocks,
            "columns": pack_binary(shingles.astype(np.uint32), lengths),
            "counts": pack_binary(
                np.minimum(counts, 2**16 - 1).astype(np.uint16), lengths
            ),
        }
    )


def _shingle_frequency_levels(block: pa.Table) -> pa.Table:
    """Return log-scaled corpus frequencies for each slab's shingles; 0 means only one text."""
    columns, lengths = unpack_binary(block["columns"], np.uint32)
    inverse = np.unique(columns, return_inverse=True)[1]
    totals = np.bincount(inverse, unpack_binary(block["counts"], np.uint16)[0])
    levels = np.minimum(np.log2(totals) * _LEVELS_PER_DOUBLING, 255).astype(np.uint8)
    return block.select(["slab", "block"]).append_column(
        "levels", pack_binary(levels[inverse], lengths)
    )


def _build_bounded_sets(
    slab: pa.Table, metadata: pa.Table, shingle_words: int, bound: Fraction
) -> pa.Table:
    """Build and prefix-filter a slab's shingle sets; ``rare`` holds the shared prefix shingles.

    Each ``metadata`` row has either a representative ``node`` or a ``block``'s frequency levels.
    """
    representatives, blocks = (
        metadata.filter(pc.is_valid(metadata[name])) for name in ("node", "block")
    )
    slab = _select_representatives(slab, representatives)
    shingles, sizes = _hash_shingles(slab, shingle_words)
    inverse = np.unique(shingles, return_inverse=True)[1]
    levels = unpack_binary(blocks.sort_by("block")["levels"])[0][inverse]
    num_unshared = np.add.reduceat(
        levels == 0, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    prefix_lengths = (
        sizes * (bound.denominator - bound.numerator) // bound.denominator + 1
    )
    num_shared_rare = np.maximum(prefix_lengths - num_unshared, 0)

    is_candidate = num_shared_rare > 0
    mask = np.repeat(is_candidate, sizes)
    candidate_sizes = sizes * is_candidate
    shingles = shingles[mask]
    by_frequency = np.lexsort((levels[mask], lengths_to_row_indices(candidate_sizes)))
    rare = shingles[
        by_frequency[
            expand_ranges(
                lengths_to_offsets(candidate_sizes)[:-1] + num_unshared, num_shared_rare
            )
        ]
    ]
    return pa.table(
        {
            "key": slab["key"],
            **{name: representatives[name] for name in ("copies", "lowest_id", "node")},
            "size": sizes,
            "shingles": pack_binary(shingles, candidate_sizes),
            "rare": to_list_array(rare.view(np.int64), num_shared_rare),
        }
    )


def _find_similar_sets(
    sets: DataFrame, bound: Fraction, count_links: bool, scratch: ScratchSpace
) -> DataFrame:
    postings = sets.select("node", "size", explode("rare").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("crowd"))
        .where(col("crowd") > 1)
    )
    shared = salted_left_join(
        postings, scratch.table(frequencies, "crowds"), ["shingle"], counts="crowd"
    )
    shared = scratch.table(shared.where(isnotnull("crowd")), "shared")
    anchored = scratch.table(_assign_anchors(shared), "anchors")
    skewed_anchors = _find_skewed_anchors(anchored, scratch)
    if count_links or skewed_anchors.isEmpty():
        strips = _assign_strips(anchored, skewed_anchors).select("node", "strip")
        columns = _strip_columns(shared, strips)
        tiles = _find_candidate_tiles(
            columns, columns, col("a.strip") <= col("b.strip"), bound
        )
        return _product(sets, strips, tiles, bound)

    hub_pairs = scratch.table(
        _pair_with_hubs(shared, anchored, skewed_anchors, scratch), "spokes"
    )
    groups = scratch.table(
        _group_by_hub_links(sets, hub_pairs, bound, scratch), "groups"
    )
    regrouped = anchored.join(groups, "node", "left")
    regrouped = scratch.table(
        regrouped.withColumn("anchor", nvl("group", "anchor")), "anchors"
    )
    strips = _assign_strips(regrouped, _find_skewed_anchors(regrouped, scratch)).select(
        "node", "strip", "group"
    )
    tiles = _find_cross_group_tiles(
        _strip_columns(shared, strips, "group"), bound, scratch
    )
    return _product(sets, strips, tiles, bound).union(
        groups.select("node", "group", lit(1))
    )


def _assign_anchors(shared: DataFrame) -> DataFrame:
    """Assign each text an ``anchor`` (its most frequent rare shingle) and a typicality score."""
    return shared.groupBy("node", "size").agg(
        F.max(struct("crowd", "shingle"))["shingle"].alias("anchor"),
        (F.sum("crowd") / col("size")).alias("typical"),
    )


def _find_skewed_anchors(anchored: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the anchors whose rows need multiple strips, with the strip count in ``parts``."""
    weight = F.sum(greatest(col("size") / _STRIP_SHINGLES_PER_ROW, lit(1)))
    num_fine_strips = least(num_splits(weight, STRIP_ROWS), lit(_FINE_STRIPS))
    num_strips = greatest(num_fine_strips, num_splits(weight, _MAX_STRIP_ROWS))
    strip_counts = anchored.groupBy("anchor").agg(num_strips.alias("parts"))
    return scratch.table(strip_counts.where(col("parts") > 1), "heavy-anchors")


def _assign_strips(anchored: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Assign each row a ``strip`` by anchor, salting skewed anchors across multiple strips."""
    strip = xxhash64("anchor", pmod(xxhash64("node"), "parts"))
    return salted_left_join(anchored, skewed_anchors, ["anchor"]).withColumn(
        "strip", strip
    )


def _pair_with_hubs(
    shared: DataFrame,
    anchored: DataFrame,
    skewed_anchors: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Pair the texts containing a skewed anchor with the most typical of them, the ``hub``."""
    postings = shared.select("node", "size", col("shingle").alias("anchor"))
    members = salted_left_join(postings, skewed_anchors, ["anchor"]).where(
        isnotnull("parts")
    )
    members = scratch.table(
        members.join(anchored.select("node", "typical"), "node"), "holders"
    )
    hubs = members.groupBy("anchor").agg(
        F.max(struct("typical", "node"))["node"].alias("hub")
    )
    hub_pairs = salted_left_join(members, hubs, ["anchor"]).where(
        col("node") != col("hub")
    )
    return hub_pairs.select("node", "size", "hub").distinct()


def _group_by_hub_links(
    sets: DataFrame, hub_pairs: DataFrame, bound: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the texts connected through hubs, with each component's lowest node as ``group``."""
    hub_pairs = hub_pairs.withColumn("anchor", col("hub"))
    strips = _assign_strips(hub_pairs, _find_skewed_anchors(hub_pairs, scratch))
    tiles = (
        strips.select("hub", "strip", lit(0)).toDF("left", "right", "weight").distinct()
    )
    tiles = scratch.table(tiles, "hub-tiles")
    # Each hub forms a single-row strip, using its node id as the strip id.
    all_strips = strips.select("node", "strip").union(
        tiles.select("left", "left").distinct()
    )
    members = find_component_roots(_product(sets, all_strips, tiles, bound)).select(
        "node", "parent"
    )
    return members.union(members.select("parent", "parent").distinct()).toDF(
        "node", "group"
    )


def _strip_columns(shared: DataFrame, strips: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each strip's rare shingles, with size statistics for the sets containing them."""
    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    columns = shared.join(strips, "node").groupBy("shingle", "strip", *extra_cols)
    return columns.agg(*size_bounds, F.sum("size").alias("sum"))


def _find_cross_group_tiles(
    columns: DataFrame, bound: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the candidate tiles that are not contained in a single group.

    Each shingle's most frequent group appears on only one side of the join.
    """
    columns = scratch.table(columns, "columns")
    main_group = mode("group", deterministic=True).alias("main")
    main_groups = columns.where(isnotnull("group")).groupBy("shingle").agg(main_group)
    others = salted_left_join(
        columns, scratch.table(main_groups, "main-groups"), ["shingle"]
    )
    others = others.where(isnull("group") | (col("group") != col("main")))
    is_cross_group = isnull("a.group") | ~col("a.group").eqNullSafe(col("b.group"))
    return scratch.table(
        _find_candidate_tiles(others, columns, is_cross_group, bound), "tiles"
    )


def _find_candidate_tiles(
    a: DataFrame, b: DataFrame, condition: Column, bound: Fraction
) -> DataFrame:
    """Return candidate strip pairs (``left`` <= ``right``) with an estimated cost as ``weight``."""

    def passes_size_filter(side: str, other_side: str) -> Column:
        scaled_min_size = col(f"{side}.smallest") * bound.numerator
        return scaled_min_size <= col(f"{other_side}.largest") * bound.denominator

    strip_cols = "a.strip", "b.strip"
    return (
        a.alias("a")
        .join(b.alias("b"), "shingle")
        .where(condition & passes_size_filter("a", "b") & passes_size_filter("b", "a"))
        .groupBy(least(*strip_cols).alias("left"), greatest(*strip_cols).alias("right"))
        .agg(ceil(log2(F.max(col("a.sum") + col("b.sum")))).alias("weight"))
    )


def _product(
    sets: DataFrame, strips: DataFrame, tiles: DataFrame, bound: Fraction
) -> DataFrame:
    """Shuffle both strips of each tile to one task and multiply them to find links."""
    num_tasks = get_shuffle_partitions(sets)
    strip = explode(array_distinct(array("left", "right"))).alias("strip")
    tile_strips = _assign_tasks_round_robin(tiles, num_tasks).select("*", strip)
    candidates = sets.where(size("rare") > 0).select("node", "copies", "shingles")
    return (
        candidates.join(tile_strips.join(strips, "strip"), "node")
        .repartitionById(num_tasks, "task")
        .groupBy("task", "left", "right")
        .applyInArrow(lambda tile: _find_tile_links(tile, bound), LINK_SUMMARY_SCHEMA)
    )


def _assign_tasks_round_robin(tiles: DataFrame, num_tasks: int) -> DataFrame:
    """Assign each tile a ``task`` round-robin by weight, as hashing could co-locate heavy tiles."""
    block = struct("weight", shiftright("left", 56))
    with_ones = tiles.withColumn("one", lit(1))
    numbered = with_running_sum(
        with_ones, [], ["weight", "left", "right"], block, number="one"
    )
    return numbered.select(
        "left", "right", (col("number") % num_tasks).cast("int").alias("task")
    )


def _find_tile_links(tile: pa.Table, bound: Fraction) -> pa.Table:
    shingles, sizes = unpack_binary(tile["shingles"], np.uint64)
    starts = lengths_to_offsets(sizes)
    strips = tile["strip"].to_numpy()
    left, right = (
        np.flatnonzero(strips == tile[side][0].as_py()) for side in ("left", "right")
    )
    overlaps = overlap_counts(
        *(
            (shingles[expand_ranges(starts[rows], sizes[rows])], sizes[rows])
            for rows in (left, right)
        )
    )
    scaled_min_overlap = bound.numerator * (sizes[left, None] + sizes[right])
    is_linked = overlaps * (bound.numerator + bound.denominator) >= scaled_min_overlap
    i, j = np.nonzero(np.triu(is_linked, 1) if len(left) == len(tile) else is_linked)
    return summarize_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), left[i], right[j]
    )
