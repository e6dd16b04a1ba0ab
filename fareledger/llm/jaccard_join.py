"""Group near-duplicate documents using an exact Jaccard self-join on their word shingles.

1. Count all segment signatures. A set with enough segments unique to its text cannot have a match,
   which prunes most of a corpus. Deduplicate the remaining sets.
2. Index those sets by their segments and one-deletion neighbourhoods. Each set probes the shortest
   posting lists, using zero probes per segment, one (exact match) or two (neighbours as well).
3. Verify each set against the centres (highest-weight sets) of its posting lists, and compute the
   connected components of the resulting edges.
4. Compare, in tiles, the pairs that share a posting list but not yet a group, and verify them.

The groups match those of the full join, but a large cluster of near-duplicates costs about one edge
per member.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    size,
    some,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fareledger.llm.arrays import RaggedArray, lengths_to_offsets
from fareledger.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    MAX_ID,
    join_results,
    key_columns,
    select_keyed_texts,
    lookup_table,
    temp_column_name,
)
from fareledger.llm.pigeonhole import PartitionScheme, fold_sketches, build_shingle_sets
from fareledger.llm.tasks import Columns, concat_columns, map_partitions, map_slices
from fareledger.operators.graphs import connected_components
from fareledger.operators.skew import get_shuffle_partitions
from fareledger.sources.scratch import Workspace, materialize, workspace

TILE_SIDE = 256

_INITIAL_CANDIDATES = 2
_ROLES = (False, True)
_LOOKUP_TYPE = "struct<step: int, deletion: boolean, others: long>"
_INDEX_ENTRY_SCHEMA = "set_id long, guest boolean, spare int, segment int, deletion boolean, signature long"


def _extract_nonempty_segments(
    width: int, scheme: PartitionScheme, batch: pa.RecordBatch
) -> Columns:
    sets = build_shingle_sets(batch["text"], width)
    text_hash = batch["text_hash"].to_numpy()
    parts = []
    for is_guest in _ROLES:
        segments = scheme.segments(sets, is_guest)
        nonempty = np.bincount(segments.slot, minlength=len(segments.row)) > 0
        owner = text_hash[segments.row[nonempty]] << 1 | is_guest
        parts.append({"signature": segments.signature[nonempty], "owner": owner})
    return concat_columns(parts)


def _count_unshared_segments(
    texts: DataFrame, width: int, scheme: PartitionScheme
) -> DataFrame:
    """Count the segments unique to each text, in its indexed and guest (probe-only) roles."""
    signatures = map_slices(
        texts,
        partial(_extract_nonempty_segments, width, scheme),
        "signature long, owner long",
    )
    owner = col("owner")
    return (
        signatures.groupBy("signature")
        .agg(F.min(owner).alias("owner"), F.max(owner).alias("last_owner"))
        .filter(owner == col("last_owner"))
        .groupBy(owner.bitwiseAND(~1).alias("owner"))
        .agg(
            array(*(count_if(owner.bitwiseAND(1) == n) for n in (0, 1))).alias(
                "private"
            )
        )
    )


def _build_set_profiles(
    width: int, scheme: PartitionScheme, batch: pa.RecordBatch
) -> Columns:
    """Compute each set's size and digest, keeping its shingles only if it may have a match."""
    sets = build_shingle_sets(batch["text"], width)
    n_unshared = batch["private"].flatten().to_numpy().reshape(-1, len(_ROLES))
    n_required = np.column_stack(
        [scheme.roles(sets.lengths, is_guest)[2] for is_guest in _ROLES]
    )
    may_match = (n_unshared < n_required).any(axis=1)
    shingles = sets.values[np.repeat(may_match, sets.lengths)].view(np.int64)
    return {
        **{key: batch[key] for key in DOC_KEY},
        "size": sets.lengths,
        "digest": [xxh3_128_digest(sets[row]) for row in range(len(sets))],
        "shingles": RaggedArray(
            shingles, lengths_to_offsets(sets.lengths * may_match)
        ).to_lists(),
    }


def _read_shingle_sets(batch: pa.RecordBatch) -> RaggedArray:
    shingles = RaggedArray.of_lists(batch["shingles"])
    return RaggedArray(shingles.values.view(np.uint64), shingles.offsets)


def _build_index_entries(scheme: PartitionScheme, batch: pa.RecordBatch) -> Columns:
    """Build an entry per segment and deletion; ``spare`` is the number of probes a set can skip."""
    sets = _read_shingle_sets(batch)
    ids = batch["set_id"].to_numpy()
    parts = []
    for is_guest in _ROLES:
        _, n_segments, n_required = scheme.roles(sets.lengths, is_guest)
        segments = scheme.segments(sets, is_guest)
        slots = np.concatenate([np.arange(len(segments.row)), segments.slot])
        parts.append(
            {
                "set_id": ids[segments.row][slots],
                "guest": np.full(len(slots), is_guest),
                "spare": (2 * n_segments - n_required).astype(np.int32)[segments.row][
                    slots
                ],
                "segment": segments.number.astype(np.int32)[slots],
                "deletion": np.arange(len(slots)) >= len(segments.row),
                "signature": np.concatenate([segments.signature, segments.deletions()]),
            }
        )
    return concat_columns(parts)


def _find_shared_entries(entries: DataFrame, work: Workspace) -> DataFrame:
    """Return entries that match another, with counts of other indexed segments and deletions."""
    is_segment = ~col("deletion")
    is_indexed = ~col("guest")
    filters = {
        "segments": is_indexed & is_segment,
        "deletions": is_indexed & ~is_segment,
    }
    signature_counts = work.store(
        entries.groupBy("signature")
        .agg(
            *(count_if(cond).alias(name) for name, cond in filters.items()),
            (some(is_segment) & (count("*") > 1)).alias("meet"),
        )
        .filter("meet")
        .drop("meet")
    )
    other_counts = {
        name: col(name) - cond.cast("int") for name, cond in filters.items()
    }
    return entries.join(signature_counts, "signature").withColumns(other_counts)


def _select_probes(shared_entries: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe, skipping its most expensive probes.

    A similar set missed by a segment's first probe differs by at least one shingle in that segment,
    and one missed by both probes differs by at least two. Enough probes therefore find every match.
    """
    role_key = ("set_id", "guest")
    deletion = col("deletion")
    shared_entries = shared_entries.repartition(*role_key)
    exact_cost = F.sum(when(deletion, 0).otherwise(col("segments")))
    neighbour_cost = F.sum(when(deletion, col("segments")).otherwise(col("deletions")))
    cost_window = Window.partitionBy(*role_key).orderBy(
        desc("cost"), desc("step"), "segment"
    )
    # Any entry can probe the indexed segments; a whole segment can also probe the deletions.
    lookups = array(
        struct(deletion.cast("int"), lit(False), "segments").cast(_LOOKUP_TYPE),
        struct(lit(1), lit(True), when(~deletion, col("deletions"))).cast(_LOOKUP_TYPE),
    )
    selected_probes = (
        shared_entries.groupBy(*role_key, "spare", "segment")
        .agg(array(exact_cost, greatest(exact_cost, neighbour_cost)).alias("costs"))
        .select(
            *role_key, "spare", "segment", posexplode("costs").alias("step", "cost")
        )
        .withColumn("place", row_number().over(cost_window))
        .filter(col("place") > col("spare"))
    )
    return (
        shared_entries.select(*role_key, "segment", "signature", inline(lookups))
        .filter(col("others") > 0)
        .join(selected_probes, [*role_key, "segment", "step"], "semi")
        .select(_posting_list_id().alias("list_id"), "set_id")
    )


def _posting_list_id() -> Column:
    return xxhash64("signature", "deletion")


def _get_posting_list_members(
    shared_entries: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return the sets in the probed lists; ``weight`` is how often others share their segments."""
    indexed = shared_entries.filter(~col("guest"))
    weights = indexed.groupBy("set_id").agg(
        F.sum(when(col("deletion"), 0).otherwise(col("segments"))).alias("weight")
    )
    return (
        indexed.select(_posting_list_id().alias("list_id"), "set_id")
        .join(probes.select("list_id").distinct().hint("rebalance"), "list_id", "semi")
        .join(weights, "set_id")
    )


def _select_top_candidates(probes: DataFrame, centres: DataFrame) -> DataFrame:
    """Pair each set with the most frequent centres of the posting lists it probes."""
    order = (desc("count"), desc("weight"), desc("centre"))
    return (
        probes.join(centres, "list_id")
        .filter(col("set_id") != col("centre"))
        .repartition("set_id")
        .groupBy("set_id", "centre", "weight")
        .count()
        .withColumn(
            "place", row_number().over(Window.partitionBy("set_id").orderBy(*order))
        )
        .filter(col("place") <= _INITIAL_CANDIDATES)
        .select(col("set_id").alias("source"), col("centre").alias("target"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (``source``, ``target``) pairs that meet the Jaccard threshold."""
    id_cols = ("source", "target")
    pairs = pairs.select(greatest(*id_cols), least(*id_cols)).toDF(*id_cols).distinct()
    for id_col in id_cols:
        side = sets.select(
            col("set_id").alias(id_col), col("shingles").alias(f"{id_col}_set")
        )
        pairs = pairs.join(side, id_col)
    intersection_size = size(array_intersect("source_set", "target_set")).cast("long")
    total_size = size("source_set").cast("long") + size("target_set")
    # As a generator's output, the intersection is computed once for both the filter and the result.
    return (
        pairs.withColumn("n_common", explode(array(intersection_size)))
        .select(*id_cols, "n_common", (total_size - col("n_common")).alias("n_union"))
        .filter(100 * col("n_common") >= percent * col("n_union"))
    )


def _compare_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each tile's cross-group candidate pairs that pass the size and sketch filters."""
    for batch in filter(len, batches):
        candidates = []
        for tile in zip(batch["probing"], batch["indexed"], strict=True):
            sides = [side.values for side in tile]
            ids, groups, sizes = (
                [side.field(name).to_numpy() for side in sides]
                for name in ("set_id", "group", "size")
            )
            sketches = [RaggedArray.of_lists(side.field("sketch")) for side in sides]
            n_words = min(side.lengths.min() for side in sketches)
            left, right = (fold_sketches(side, n_words) for side in sketches)
            hamming = np.array(
                [np.bitwise_count(x ^ right).sum(axis=1, dtype=int) for x in left]
            )
            min_distance = np.maximum(hamming, np.abs(np.subtract.outer(*sizes)))
            may_match = (100 + percent) * min_distance <= (
                100 - percent
            ) * np.add.outer(*sizes)
            rows, columns = np.nonzero(may_match & np.not_equal.outer(*groups))
            candidates.append({"source": ids[0][rows], "target": ids[1][columns]})
            if len(rows) > TILE_SIDE:
                yield candidates.pop()
        if candidates:
            yield concat_columns(candidates)


def _build_tiles(
    members: DataFrame, sketches: DataFrame, work: Workspace, side: int
) -> DataFrame:
    """Pair blocks of probing sets with blocks of indexed sets within each posting list.

    A pair of blocks is skipped if both belong to the same group as the list's centre.
    """
    outside = col("outside")
    key_cols = ("list_id", "probes", "outside")
    other_side_has_outside = {
        probes: some(outside & (col("probes") != probes)).over(
            Window.partitionBy("list_id")
        )
        for probes in (False, True)
    }
    block_counts = work.store(
        members.groupBy(*key_cols)
        .agg(ceil(count("*") / side).alias("n_blocks"))
        .withColumn(
            "open",
            when(col("probes"), other_side_has_outside[True]).otherwise(
                other_side_has_outside[False]
            ),
        )
        .filter(outside | col("open"))
    )
    blocks = work.store(
        members.join(block_counts, list(key_cols))
        .join(sketches, "set_id")
        .groupBy(*key_cols, pmod(F.hash("set_id"), "n_blocks").alias("block"))
        .agg(collect_list(struct("set_id", "group", "size", "sketch")).alias("sets"))
    )
    probing = blocks.filter(col("probes")).withColumnRenamed("sets", "probing")
    indexed = blocks.filter(~col("probes")).withColumnRenamed("sets", "indexed")
    from_outside = probing.filter(outside).join(indexed, "list_id")
    from_inside = probing.filter(~outside).join(indexed.filter(outside), "list_id")
    tiles = from_outside.union(from_inside).select("probing", "indexed")
    return tiles.repartition(get_shuffle_partitions(tiles))


def _find_posting_list_edges(
    members: DataFrame,
    sets: DataFrame,
    work: Workspace,
    scheme: PartitionScheme,
    tile_side: int,
) -> DataFrame:
    """Find similar pairs that share a posting list but belong to different groups."""

    def build_sketches(batch: pa.RecordBatch) -> Columns:
        batch_sets = _read_shingle_sets(batch)
        sketches = scheme.sketches(batch_sets).to_lists()
        return {
            "set_id": batch["set_id"],
            "size": batch_sets.lengths,
            "sketch": sketches,
        }

    sketched = map_slices(
        sets, build_sketches, "set_id long, size long, sketch array<long>", "shingles"
    )
    candidates = map_partitions(
        _build_tiles(members, sketched, work, tile_side),
        partial(_compare_tiles, scheme.percent),
        "source long, target long",
    )
    return _verified(candidates, sets, scheme.percent)


def _build_inverted_index(
    sets: DataFrame, work: Workspace, scheme: PartitionScheme
) -> DataFrame:
    """Return each posting list's indexed and probing sets, distinguished by the ``probes`` flag."""
    entries = map_slices(
        sets, partial(_build_index_entries, scheme), _INDEX_ENTRY_SCHEMA, "shingles"
    )
    shared_entries = work.store(_find_shared_entries(entries, work))
    probes = work.store(_select_probes(shared_entries))
    indexed = work.store(_get_posting_list_members(shared_entries, probes))
    return probes.withColumn("probes", lit(True)).unionByName(
        indexed.withColumn("probes", lit(False)), allowMissingColumns=True
    )


def _find_spanning_edges(
    sets: DataFrame, work: Workspace, scheme: PartitionScheme, tile_side: int
) -> DataFrame:
    """Find edges between set ids that give the same connected components as all similar pairs."""
    members = _build_inverted_index(sets, work, scheme)
    centre_agg = F.max(struct("weight", col("set_id").alias("centre"))).alias("central")
    centres = work.store(
        members.filter("NOT probes")
        .groupBy("list_id")
        .agg(centre_agg)
        .select("list_id", "central.*")
    )
    top_candidates = _select_top_candidates(
        members.filter("probes").drop("weight"), centres
    )
    groups = connected_components(_verified(top_candidates, sets, scheme.percent))

    def with_group(df: DataFrame, id_col: str, group_col: str) -> DataFrame:
        grouped = df.drop("weight").join(groups.toDF(id_col, group_col), id_col, "left")
        return grouped.withColumn(group_col, coalesce(group_col, id_col))

    members = work.store(
        with_group(members, "set_id", "group")
        .join(with_group(centres, "centre", "central_group"), "list_id")
        .withColumn("outside", col("group") != col("central_group"))
        .drop("centre", "central_group")
    )
    cross_group_edges = _find_posting_list_edges(members, sets, work, scheme, tile_side)
    return cross_group_edges.select("source", "target").union(groups)


def _build_profiles_and_sets(
    docs: DataFrame, work: Workspace, width: int, scheme: PartitionScheme
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set ``size`` and ``digest``, and the distinct sets that may match."""
    texts = select_keyed_texts(docs)
    counted = (
        texts.withColumn("owner", shiftleft("text_hash", 1))
        .join(
            work.store(_count_unshared_segments(texts, width, scheme)), "owner", "left"
        )
        .withColumn("private", coalesce("private", lit([0, 0])))
    )
    schema = f"{DOC_KEY_SCHEMA}, size long, digest binary, shingles array<long>"
    profiles = work.store(
        map_slices(counted, partial(_build_set_profiles, width, scheme), schema)
    )
    sets = work.store(
        profiles.filter(size("shingles") > 0)
        .groupBy("digest")
        .agg(first("shingles").alias("shingles"))
        .sortWithinPartitions("digest")
        .withColumn("set_id", monotonically_increasing_id())
    )
    return profiles.drop("shingles"), sets


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_side: int = TILE_SIDE,
) -> tuple[DataFrame, DataFrame]:
    """Run the full join, returning the documents with a ``set_digest`` and all similar pairs.

    Documents with equal shingle sets share a digest, which is null if there are no shingles. Each
    pair of distinct, similar sets is one row of ``left_digest``, ``right_digest``, ``n_common`` and
    ``n_union``. Sets are defined as in ``group_near_duplicates``, which is far cheaper when a
    document has thousands of near-duplicates.
    """
    scheme = PartitionScheme(min_percent)
    with workspace(docs.sparkSession) as work:
        profiles, sets = _build_profiles_and_sets(docs, work, shingle_words, scheme)
        singleton_groups = {"group": col("set_id"), "outside": lit(True)}
        members = _build_inverted_index(sets, work, scheme).withColumns(
            singleton_groups
        )
        edges = _find_posting_list_edges(members, sets, work, scheme, tile_side)
        for key, name in (("source", "left_digest"), ("target", "right_digest")):
            edges = edges.join(
                sets.select("set_id", "digest").toDF(key, name), key
            ).drop(key)
        edges = materialize(edges, "links")
        digests = materialize(profiles.filter(col("size") > 0).distinct(), "digests")
    return (
        join_results(docs, digests, lambda result: {"set_digest": result["digest"]}),
        edges,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Materialize each ``DOC_KEY`` with its ``n_shingles`` and the ``first`` key of its group."""
    scheme = PartitionScheme(min_percent)
    with workspace(docs.sparkSession) as work:
        profiles, sets = _build_profiles_and_sets(docs, work, shingle_words, scheme)
        components = connected_components(
            _find_spanning_edges(sets, work, scheme, tile_side)
        )
        set_components = sets.join(components.toDF("set_id", "component"), "set_id")
        component = col("component").cast("string").cast("binary")
        labelled = work.store(
            profiles.groupBy(*DOC_KEY, "size", "digest")
            .agg(count("*").alias("n_rows"))
            .join(set_components.select("digest", "component"), "digest", "left")
            .select(
                *DOC_KEY, "size", "n_rows", coalesce(component, "digest").alias("group")
            )
        )
        group_stats = work.store(
            labelled.filter(col("size") > 0)
            .groupBy("group")
            .agg(F.min(struct(*DOC_KEY)).alias("first"), count("*").alias("group_size"))
        )
        grouped = labelled.join(group_stats, "group", "left").select(
            *DOC_KEY,
            "n_rows",
            col("size").alias("n_shingles"),
            coalesce("first", struct(*DOC_KEY)).alias("first"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
        return materialize(grouped, "near-duplicates")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``n_shingles``, and the ``component_id`` and ``component_size`` of each document's group.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its
    distinct shingles of ``shingle_words`` words, or one shingle of all its words if it has fewer;
    shingles are compared by 64-bit hash. Two documents are linked if their Jaccard similarity is at
    least ``min_percent`` percent, and each connected component is a group. A group's id is its
    smallest ``doc_id``, or null if all its ids are null. A null, empty or whitespace-only text has
    no shingles and forms its own group. The package's rules on ids and duplicate rows apply.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        first_id = result["first"]["id"]
        return {
            "n_shingles": result["n_shingles"],
            "component_id": when(first_id != MAX_ID, first_id).otherwise(col("doc_id")),
            "component_size": result["group_size"],
        }

    return join_results(
        docs,
        find_near_duplicate_groups(docs, shingle_words, min_percent, tile_side),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate each ``group_near_duplicates`` group, keeping the row with the smallest key.

    If several rows share that id and text, keep the one whose JSON representation sorts first.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, min_percent)
    count_col = temp_column_name()
    first_count = when(struct(*DOC_KEY) == col("first"), col("n_rows"))
    affected = groups.select(*DOC_KEY, first_count.otherwise(0).alias("n_rows")).filter(
        "n_rows != 1"
    )
    marked = join_results(
        docs, lookup_table(affected), lambda result: {count_col: result["n_rows"]}
    )
    unique_rows = marked.filter(isnull(count_col)).drop(count_col)
    duplicates = marked.filter(col(count_col) > 1).drop(count_col)
    deduplicated = (
        duplicates.select(
            struct(*key_columns().values()).alias("key"), struct("*").alias("row")
        )
        .groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))
