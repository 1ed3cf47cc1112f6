"""Near-duplicate document detection with MinHash and an LSH forest (Bawa, Condie and Ganesan).

Each tree is the corpus sorted by a label made of MinHash values, so similar texts share long
prefixes. A document's candidates are its neighbors with the longest common prefixes, so the depth
adapts: shallow where the tree is sparse, deep where it is dense.

These few candidates connect nearly every component. To avoid missing edges, any region (a prefix
bucket at the minimum depth) that still contains several components is resolved in three steps:
prune texts that provably have no match there, compare the rest with the most representative text
of the largest component, and compare those still unmatched with all others in bounded-size tiles.
The first two steps take linear time and resolve large clusters of texts generated from a template.

All edges are verified on the full shingle sets, with each shingle represented as a 64-bit hash.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, first, octet_length

from docketry.llm.arrays import (
    to_binary_array,
    changes,
    hash_words,
    union_components,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    iter_runs,
    split_words,
    concat_text_bytes,
    rebatch_by_text_size,
)
from docketry.llm.components import find_min_components
from docketry.llm.corpus import prepare_texts
from docketry.llm.layout import split_by_bloom_filter, tiles
from docketry.llm.staging import Stage, staging, store
from docketry.operators.joins import skew_join
from docketry.operators.rows import top_n_per_key

_CHUNK_BYTES = 1 << 19
_INITIAL_CANDIDATES = 2
_MIN_DEPTH_CAP = 16
_SHINGLES_PER_MATMUL = 2048
# Fixed overhead added to each text's size, which bounds the number of rows in a tile.
_TILE_ROW_BYTES = 2048
_EDGE_SCHEMA = "source long, target long"


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and search parameters for the LSH forest.

    Two texts are similar if the Jaccard similarity of their shingle sets is at least `min_percent`
    percent. For a pair exactly at the threshold, the probability of sharing no region in any tree
    is at most `miss_rate`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 24
    miss_rate: float = 1e-4
    tile_bytes: int = 2 << 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.least_depth < 1
        ):
            raise ValueError(
                "needs shingles of a word or more, a percentage, and enough trees"
            )

    @property
    def least_depth(self) -> int:
        """The minimum search depth: the longest prefix length that still meets `miss_rate`."""
        collision_probs = (self.min_percent / 100) ** np.arange(1, _MIN_DEPTH_CAP + 1)
        return int(np.sum((1 - collision_probs) ** self.trees <= self.miss_rate))

    @property
    def depth(self) -> int:
        """The number of MinHash values in a label."""
        return math.ceil(1.5 * self.least_depth) + 1


def find_near_duplicates(
    documents: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    Texts are ASCII-lowercased and split on whitespace. Near-duplicates are grouped into connected
    components of the similarity graph. Each is identified by its smallest id, which is the one kept.

    A text with fewer words than the shingle width has a single shingle of all its words. A null,
    empty or blank text has no shingles and no edges. Long texts are not truncated, and texts with
    identical shingle sets are indexed as one node. Null and duplicate ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    texts = prepare_texts(documents)
    with staging(texts.sparkSession) as stage:
        schema = "doc_id long, n_shingles long, digest binary, labels array<binary>"
        sketches = stage(
            texts.mapInArrow(lambda batches: _compute_sketches(batches, config), schema)
        )
        nodes = stage(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), first("labels").alias("labels"))
        )
        components = _find_similarity_components(nodes, texts, config, stage)
        digest_components = nodes.join(components, "node", "left").select(
            "digest", "node", "component"
        )
        return store(
            skew_join(
                sketches, digest_components, ["digest"], "left", spread_by="doc_id"
            )
            .selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, node, doc_id) AS component_id",
            )
            .withColumn("kept", expr("doc_id = component_id"))
        )


def _find_similarity_components(
    nodes: DataFrame, texts: DataFrame, config: LshForestConfig, stage: Stage
) -> DataFrame:
    """Return `node` and `component` for every distinct shingle set with at least one edge."""
    visits = stage(
        nodes.select("node", explode("labels").alias("label"))
        .orderBy("label", "node")
        .mapInArrow(
            lambda batches: (
                _find_nearest_neighbors(batch, config) for batch in batches
            ),
            "node long, region binary, neighbour long, depth long",
        )
    )
    candidate_ids = visits.selectExpr("node AS doc_id")
    candidate_docs = split_by_bloom_filter(texts, candidate_ids)[0].join(
        candidate_ids.distinct().hint("merge"), "doc_id", "left_semi"
    )
    candidate_texts = stage(candidate_docs.toDF("node", "text"))
    neighbor_scores = (
        visits.dropna().groupBy("node", "neighbour").agg(F.sum("depth").alias("depth"))
    )
    initial_edges = (
        top_n_per_key(
            neighbor_scores,
            ["node"],
            [desc("depth"), "neighbour"],
            _INITIAL_CANDIDATES,
            "rank",
        )
        .selectExpr(
            "least(node, neighbour) AS source", "greatest(node, neighbour) AS target"
        )
        .distinct()
        .join(candidate_texts.toDF("source", "text"), "source")
        .join(candidate_texts.toDF("target", "other"), "target")
        .mapInArrow(lambda batches: _verify_pairs(batches, config), _EDGE_SCHEMA)
    )
    groups = stage(find_min_components(initial_edges, stage))
    members = stage(_unsettled(visits, groups, stage).join(candidate_texts, "node"))
    members = stage(
        members.join(_prune_candidates(members, config, stage), ["cell", "node"])
    )
    center_edges = stage(_link_to_cell_centers(members, config, stage))
    reassignments = center_edges.selectExpr(
        "source AS component", "target AS cell", "target AS joined"
    )
    tile_inputs = (
        skew_join(
            members, reassignments, ["cell", "component"], "left", spread_by="node"
        )
        .selectExpr("cell", "node", "coalesce(joined, component) AS component", "text")
        .selectExpr(
            "*", "explode(array_distinct(array(false, component != cell))) AS left"
        )
    )
    row_weight = (octet_length("text") + _TILE_ROW_BYTES) / config.tile_bytes
    tile_edges = tiles(tile_inputs, "node", row_weight, stage).applyInArrow(
        lambda tile: _verify_tile(tile, config), _EDGE_SCHEMA
    )
    return find_min_components(
        groups.toDF("source", "target").union(center_edges).union(tile_edges), stage
    )


def _unsettled(visits: DataFrame, groups: DataFrame, stage: Stage) -> DataFrame:
    """Return `cell`, `node` and `component` for the members of regions with multiple components.

    A cell is the union of the regions, across all trees, that share the same largest component.
    That component's members need not be compared with each other, so the cost for a very large
    component is driven by the nodes outside it.
    """
    members = visits.join(groups, "node", "left").selectExpr(
        "region", "node", "coalesce(component, node) AS component"
    )
    unresolved_regions = (
        members.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(
            expr("max(struct(count, component)).component AS cell"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    cell_members = skew_join(
        members, stage(unresolved_regions), ["region"], "inner", spread_by="node"
    )
    return cell_members.select("cell", "node", "component").distinct()


def _prune_candidates(
    members: DataFrame, config: LshForestConfig, stage: Stage
) -> DataFrame:
    """Return `cell`, `node` and `slack` for texts that could match another text in their cell.

    Shingles exclusive to one text lower the similarity of every pair it is in, and a pair's
    intersection is at most the mean of the two texts' non-exclusive shingle counts. The bound on a
    pair therefore splits into one term per text, its slack, and two texts can be similar only if
    their slacks sum to 0 or more.
    """
    percent = config.min_percent
    slack_expr = f"{100 - percent} * (size - own) - {2 * percent} * own AS slack"
    counts = _count_exclusive_shingles(members, config).filter(
        f"100 * (size - own) >= {percent}L * size"
    )
    slacks = stage(counts.selectExpr("cell", "node", slack_expr))
    max_slacks = slacks.groupBy("cell").agg(F.max("slack").alias("most"))
    with_max_slack = skew_join(slacks, max_slacks, ["cell"], "inner", spread_by="node")
    return with_max_slack.filter("slack + most >= 0").drop("most")


def _link_to_cell_centers(
    members: DataFrame, config: LshForestConfig, stage: Stage
) -> DataFrame:
    """Return edges to each cell's largest component by comparing with its highest-slack text."""
    centers = (
        members.filter("component = cell")
        .groupBy("cell")
        .agg(expr("max_by(text, struct(slack, node)) AS other"))
    )
    unmatched = members.filter("component != cell")
    return (
        skew_join(unmatched, stage(centers), ["cell"], "inner", spread_by="node")
        .selectExpr("component AS source", "cell AS target", "text", "other")
        .mapInArrow(lambda batches: _verify_pairs(batches, config), _EDGE_SCHEMA)
        .distinct()
    )


def _count_exclusive_shingles(members: DataFrame, config: LshForestConfig) -> DataFrame:
    """Count each node's shingles (`size`) and those no other node in its cell has (`own`)."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            shingle_sets = _build_shingle_sets(chunk["text"], config.shingle_words)
            values = np.concatenate(shingle_sets).view(np.int64)
            offsets = lengths_to_offsets(list(map(len, shingle_sets)))
            shingles = pa.ListArray.from_arrays(offsets, values)
            yield chunk.select(["cell", "node"]).append_column("shingles", shingles)

    # Append a sentinel shingle hashed from the id so texts with no exclusive shingles keep a row.
    explode_expr = "explode(array_append(shingles, xxhash64(node))) AS shingle"
    return (
        members.mapInArrow(
            extract_shingles, "cell long, node long, shingles array<long>"
        )
        .selectExpr("cell", "node", "size(shingles) AS size", explode_expr)
        .groupBy("cell", "shingle")
        .agg(
            expr("count(*) AS holders"), expr("min(node) node"), expr("min(size) size")
        )
        .filter("holders = 1")
        .groupBy("cell", "node", "size")
        .agg(expr("count(*) - 1 AS own"))
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: LshForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle count, set digest and MinHash labels, prefixed by tree index."""
    shape = (config.trees, config.depth)
    permutations = (
        np.random.RandomState(0).randint(1 << 32, size=shape, dtype=np.uint32) | 1
    )
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        shingle_sets = _build_shingle_sets(chunk["text"], config.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values, starts = (
            np.concatenate(shingle_sets).astype(np.uint32),
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        minhashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in permutations.flat
        ]
        labels = np.zeros(
            (len(shingle_sets), config.trees, 1 + config.depth), np.uint16
        )
        labels[:, :, 0] = np.arange(config.trees)
        labels[sizes > 0, :, 1:] = (
            np.transpose(minhashes).reshape(-1, *shape).astype(np.uint16)
        )
        flat_labels = to_binary_array(
            labels.ravel(), np.arange(0, labels.nbytes + 1, labels[0, 0].nbytes)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "labels": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * config.trees, flat_labels
                ),
            }
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero padding between texts completes the single shingle of a text shorter than `width`.
    starts = lengths_to_offsets(words.per_text + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.per_text)] = hash_words(words.distinct)[
        words.places
    ]
    hashes = np.uint64(0)
    for offset in range(width):
        hashes = combine_hashes(hashes, padded[offset : offset + starts[-1]])
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[changes(shingles)] for shingles in sorted_hashes]


def _find_nearest_neighbors(
    batch: pa.RecordBatch, config: LshForestConfig
) -> pa.RecordBatch:
    """Pair each sorted label with the adjacent node in its region that shares the longer prefix.

    Labels that are alone in their region are dropped, except for the first and last, whose regions
    may continue in other batches.
    """
    labels = concat_text_bytes(batch["label"]).view(np.uint16).reshape(len(batch), -1)
    prefix_lengths = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
    )
    prev_depths = np.append(-1, prefix_lengths)
    next_depths = np.append(prefix_lengths, -1)
    nodes = batch["node"].to_numpy()
    depths = np.maximum(prev_depths, next_depths)
    is_singleton = depths < config.least_depth
    neighbors = np.where(
        prev_depths >= next_depths, np.roll(nodes, 1), np.roll(nodes, -1)
    )
    columns = {
        "node": nodes,
        "region": pc.binary_slice(batch["label"], 0, 2 * (1 + config.least_depth)),
        "neighbour": pa.array(neighbors, mask=is_singleton),
        "depth": depths,
    }
    keep_mask = ~is_singleton
    keep_mask[[0, -1]] = True
    return pa.record_batch(columns).filter(keep_mask)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], config: LshForestConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        shingle_columns = (
            _build_shingle_sets(chunk[name], config.shingle_words)
            for name in ("text", "other")
        )
        is_match = [
            _is_similar(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), config
            )
            for a, b in zip(*shingle_columns)
        ]
        yield chunk.select(["source", "target"]).filter(is_match)


def _verify_tile(tile: pa.Table, config: LshForestConfig) -> pa.Table:
    """Compare a tile's left and right texts and return edges that merge the matching components."""
    tile = tile.sort_by([("left", "descending")])
    n_left = pc.sum(tile["left"]).as_py()
    shingle_sets = _build_shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingles, columns = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    on_side = np.zeros((2, len(shingles)), bool)
    on_side[(rows < n_left).astype(int), columns] = True
    on_both = on_side.all(axis=0)
    rows = rows[on_both[columns]]
    columns = np.cumsum(on_both)[columns[on_both[columns]]]

    intersection_sizes = np.zeros((n_left, len(shingle_sets) - n_left))
    order = np.argsort(columns)
    for _, block in iter_runs(columns[order] // _SHINGLES_PER_MATMUL):
        incidence = np.zeros((len(shingle_sets), _SHINGLES_PER_MATMUL), np.float32)
        incidence[rows[order[block]], columns[order[block]] % _SHINGLES_PER_MATMUL] = 1
        intersection_sizes += incidence[:n_left] @ incidence[n_left:].T
    left, right = np.nonzero(
        _is_similar(intersection_sizes, sizes[:n_left, None] + sizes[n_left:], config)
    )
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = union_components(
        np.arange(len(components)),
        component_indices[left],
        component_indices[n_left + right],
    )
    edges = pa.table({"source": components, "target": components[roots]})
    return edges.filter(components != components[roots])


def _is_similar(intersection_size, size_sum, config: LshForestConfig):
    return 100 * intersection_size >= config.min_percent * (
        size_sum - intersection_size
    )
