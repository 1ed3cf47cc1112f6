"""Fuzzy matching of names within edit distance 1 or 2, without an all-pairs comparison.

Each name gets deletion signatures: hashes of the name with a small part removed. Similar names
always share a signature, and names that share one are almost identical, so frequent tokens such as
`inc` or `county` do not create large groups. Only names that share a signature are compared.

Names one edit apart also match exactly on one of their halves. That half is used as the blocking
key for the shuffle, so the far more numerous signatures and candidate pairs stay task-local.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from docketry.operators.rows import get_task_count

CHARACTERS_PER_EDIT = 10

# Up to this length, signatures delete single characters. For longer names they delete whole
# blocks, which caps the number of signatures per name at about 3,300.
_LONG_NAME_THRESHOLD = 80
_NUM_BLOCKS = 32

# Possible (cut, shift) pairs for one edit in each of two blocks of a long name: how much shorter
# the matching name is, and how far the text between the two blocks is offset.
_CUTS_AND_SHIFTS = ((0, -1), (0, 0), (0, 1), (1, -1), (1, 0), (2, -1))

_SIGNATURES_PER_TASK = 2_000_000
# If more names than this share a blocking key, the group is split by halving its edit window.
_GROUP_ROWS = 50_000
_SAMPLES_PER_GROUP = 100
_MAX_HOT_GROUPS = 10_000

# Hash of the text outside the edit window, for a name of length `size` or `size - 1`.
_BLOCKING_KEY_SQL = "xxhash64(size, start, stop, left(entry.name, start), right(entry.name, size - stop))"


def find_similar_names(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return every pair of similar names as the row structs `a` and `b`, with their `distance`.

    `names` must be unique on `name` and should be materialized, as it is read several times. Two
    names are similar if their edit distance is at most `max_distance` (1 or 2) and at most a tenth
    of the longer name's length. `a` holds the name that sorts first.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    if max_distance == 2:
        return _find_pairs_by_signature(names, max_distance)
    long_pairs = _find_pairs_by_signature(
        names.filter(f"length(name) >= {_LONG_NAME_THRESHOLD}"), max_distance
    )
    return _find_one_edit_pairs(names).union(
        long_pairs.filter(
            f"greatest(length(a.name), length(b.name)) > {_LONG_NAME_THRESHOLD}"
        )
    )


def _find_one_edit_pairs(names: DataFrame) -> DataFrame:
    """Find the pairs at edit distance 1 among names of up to `_LONG_NAME_THRESHOLD` characters."""

    def generate_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        entries, starts, signature_lists = pa.concat_batches(input_batches).columns
        signatures = signature_lists.flatten().to_numpy()
        order = np.argsort(signatures)
        signatures = signatures[order]
        row_indices = signature_lists.value_parent_indices().to_numpy()[order]
        position_offsets = (
            starts.to_numpy() + 1 - signature_lists.offsets.to_numpy()[:-1]
        )
        gap = 1
        matches = np.flatnonzero(signatures[:-1] == signatures[1:])
        while len(matches):
            a = row_indices[matches]
            b = row_indices[matches + gap]
            edit_positions = order[matches] + position_offsets[a]
            yield pa.record_batch(
                {"a": entries.take(a), "b": entries.take(b), "place": edit_positions}
            )
            gap += 1
            matches = matches[matches + gap < len(signatures)]
            matches = matches[signatures[matches] == signatures[matches + gap]]

    short_names = names.filter(f"length(name) <= {_LONG_NAME_THRESHOLD}")
    (num_signatures,) = short_names.selectExpr(
        "2 * zeroifnull(sum(length(name)))"
    ).first()
    num_cores = names.sparkSession.sparkContext.defaultParallelism
    variant_sql = (
        "if(length(entry.name) < size, entry.name, overlay(entry.name, '', place, 1))"
    )
    signatures_df = (
        _explode_edit_windows(short_names)
        .repartition(
            max(num_cores, num_signatures // _SIGNATURES_PER_TASK),
            expr(_BLOCKING_KEY_SQL),
        )
        .selectExpr(
            "entry",
            "start",
            f"transform(sequence(start + 1, stop), place -> xxhash64(place, {variant_sql})) AS signatures",
        )
    )
    pair_schema = signatures_df.selectExpr(
        "entry AS a", "entry AS b", "0L AS place"
    ).schema
    # Deleting any letter of a run such as `ll` gives the same string, so deduplicate by keeping
    # each pair only at the position where its names first differ.
    return (
        signatures_df.mapInArrow(generate_candidate_pairs, pair_schema)
        .filter("left(a.name, int(place)) != left(b.name, int(place))")
        .filter("levenshtein(a.name, b.name, 1) = 1")
        .selectExpr(
            "if(a.name < b.name, a, b) AS a",
            "if(a.name < b.name, b, a) AS b",
            "1L AS distance",
        )
    )


def _explode_edit_windows(names: DataFrame) -> DataFrame:
    """Emit each row as an `entry` once per window (`start` to `stop`) that may contain an edit.

    `size` is the length of the longer name in a pair. The windows start as its two halves and are
    halved again wherever too many names share a blocking key. Group sizes are estimated from a
    sample and affect only load balancing.
    """
    pending = names.selectExpr(
        "struct(*) AS entry", "explode(array(length(name), length(name) + 1)) AS size"
    ).filter(f"size BETWEEN {CHARACTERS_PER_EDIT} AND {_LONG_NAME_THRESHOLD}")
    pending = pending.selectExpr("*", "0 AS start", "size AS stop")
    midpoint_sql = "int((start + stop) DIV 2)"
    blocking_key = expr(_BLOCKING_KEY_SQL)
    sample_interval = max(1, _GROUP_ROWS // _SAMPLES_PER_GROUP)
    completed_dfs = []
    while True:
        pending = pending.selectExpr(
            "entry",
            "size",
            f"stack(2, start, {midpoint_sql}, {midpoint_sql}, stop) AS (start, stop)",
        )
        hot_groups = (
            pending.filter(
                f"stop - start > 1 AND pmod(xxhash64(entry.name), {sample_interval}) = 0"
            )
            .groupBy(blocking_key)
            .count()
            .filter(f"count * {sample_interval} > {_GROUP_ROWS}")
            .orderBy(desc("count"))
            .take(_MAX_HOT_GROUPS)
        )
        if not hot_groups:
            return functools.reduce(DataFrame.union, completed_dfs, pending)
        is_hot_group = blocking_key.isin([key for key, _ in hot_groups])
        completed_dfs.append(pending.filter(~is_hot_group))
        pending = pending.filter(is_hot_group)


def _find_pairs_by_signature(names: DataFrame, max_distance: int) -> DataFrame:
    """Find the similar pairs among names of any length with a self-join on their signatures."""
    repartitioned = names.selectExpr(
        "name", "xxhash64(name) AS id", "length(name) AS size"
    ).repartition(get_task_count(names.sparkSession), "id")
    signatures = _deletion_signatures(repartitioned, max_distance).union(
        _block_signatures(repartitioned)
    )
    # Force a sort-merge join: Spark underestimates the exploded signatures and may broadcast them.
    candidates = (
        signatures.toDF("id_a", "signature")
        .join(signatures.toDF("id_b", "signature").hint("merge"), "signature")
        .filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    entries_by_id = names.selectExpr("xxhash64(name)", "struct(*)")
    max_length_sql = "greatest(length(a.name), length(b.name))"
    return (
        candidates.join(entries_by_id.toDF("id_a", "a"), "id_a")
        .join(entries_by_id.toDF("id_b", "b"), "id_b")
        .selectExpr(
            "a", "b", f"bigint(levenshtein(a.name, b.name, {max_distance})) AS distance"
        )
        .filter(f"distance BETWEEN 1 AND {max_length_sql} DIV {CHARACTERS_PER_EDIT}")
        .selectExpr(
            "if(a.name < b.name, a, b) AS a",
            "if(a.name < b.name, b, a) AS b",
            "distance",
        )
    )


def _deletion_signatures(names: DataFrame, max_distance: int) -> DataFrame:
    """Hash each name and its deletion variants, up to the number of edits that its length allows."""
    max_edits_sql = f"least(size DIV {CHARACTERS_PER_EDIT}, {max_distance})"
    # Deleting at a position past the last character is a no-op.
    return (
        names.filter(
            f"size BETWEEN {CHARACTERS_PER_EDIT - 1} AND {_LONG_NAME_THRESHOLD}"
        )
        .selectExpr(
            "*",
            f"explode(sequence(if({max_edits_sql} > 0, 1, size + 1), size + 1)) AS i",
        )
        .selectExpr(
            "id",
            "overlay(name, '', i, 1) AS rest",
            f"if({max_edits_sql} > 1 AND i <= size, sequence(i, size), array(size + 1)) AS places",
        )
        .selectExpr("id", "rest", "explode_outer(places) AS j")
        .selectExpr("id", "xxhash64(overlay(rest, '', j, 1)) AS signature")
    )


def _block_signatures(names: DataFrame) -> DataFrame:
    """Hash the text outside each pair of blocks, for each possible length of a pair's longer name."""
    block_pairs_sql = ", ".join(
        f"{i * _NUM_BLOCKS + j}"
        for i, j in itertools.combinations(range(_NUM_BLOCKS), 2)
    )
    alignments_sql = ", ".join(
        f"struct({cut} AS cut, {shift} AS shift)" for cut, shift in _CUTS_AND_SHIFTS
    )

    def block_start(block: str) -> str:
        return f"int(({block}) * (size + cut) DIV {_NUM_BLOCKS})"

    return (
        names.filter(f"size + 2 > {_LONG_NAME_THRESHOLD}")
        .selectExpr("*", f"inline(array({alignments_sql}))")
        .selectExpr("*", f"explode(array({block_pairs_sql})) AS blocks")
        .selectExpr(
            "*", f"blocks DIV {_NUM_BLOCKS} AS i", f"blocks % {_NUM_BLOCKS} AS j"
        )
        .selectExpr(
            "id",
            f"""xxhash64(
                size + cut,
                blocks,
                left(name, {block_start("i")}),
                substr(name, {block_start("i + 1")} + shift + 1, {block_start("j")} - {block_start("i + 1")}),
                substr(name, {block_start("j + 1")} - cut + 1)
            ) AS signature""",
        )
    )
