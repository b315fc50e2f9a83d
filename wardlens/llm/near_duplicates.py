"""Detect near-duplicate documents using SimHash (Charikar, 2002) and pigeonring filtering (Qin and Xiao, 2018)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    min_by,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardlens.llm.hamming import pigeonhole_buckets, split_bits
from wardlens.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from wardlens.llm.sparse_join import sparse_join
from wardlens.llm.tasks import map_values, slice_by_bytes
from wardlens.operators.components import with_component
from wardlens.operators.joins import lookup_join
from wardlens.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Only distinct fingerprints are searched, so exact duplicates share one entry.

    Null and blank texts have fingerprint zero and are matched like any other. Texts are never truncated. Duplicate
    rows each get an output row. ``component_id`` is null only if every ``doc_id`` in the component is null. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    leaders = _find_group_leaders(fingerprints, max_distance)
    grouped = lookup_join(
        fingerprints,
        leaders.select("fingerprint", "component_id"),
        ["fingerprint"],
        "left",
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, with all its columns.

    Ties on the id are broken by a hash of the row.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = lookup_join(
        fingerprints, _find_group_leaders(fingerprints, max_distance), ["fingerprint"]
    )
    is_leader = (struct(*DOCUMENT_KEY) == col("leader")).alias("leads")
    key_counts = members.groupBy(*DOCUMENT_KEY, is_leader).count()
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("count") > 1)))

    rows = wrap_rows(docs, *document_key())
    deduplicated = sparse_join(
        rows, duplicate_keys.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_anti"
    )
    duplicate_leader_keys = duplicate_keys.filter("leads").select(*DOCUMENT_KEY)
    if not duplicate_leader_keys.isEmpty():
        leader_rows = sparse_join(
            rows, duplicate_leader_keys, DOCUMENT_KEY, "left_semi"
        )
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = deduplicated.unionByName(
            leader_rows.groupBy(*DOCUMENT_KEY).agg(canonical_row)
        )
    return unwrap_rows(deduplicated)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def pigeonring_filter(
    differences: np.ndarray, first_segments: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of XORed pairs that satisfy the pigeonring bound, starting from their ``first_segments``.

    With the segments in a ring, a pair within ``max_distance`` has a starting segment from which every chain of
    ``length`` segments holds at most ``length / segments`` of that distance. Each step checks only remaining pairs.
    """
    masks = np.array(split_bits((1 << _BITS) - 1, max_distance + 1), np.uint64)
    candidates = np.arange(len(differences))
    distances = np.zeros(len(differences), np.uint8)
    for length in range(1, len(masks)):
        segment = masks[(first_segments[candidates] + length - 1) % len(masks)]
        distances = distances + np.bitwise_count(differences[candidates] & segment)
        within_bound = distances <= length * max_distance // len(masks)
        candidates = candidates[within_bound]
        distances = distances[within_bound]
    return candidates


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_values(
        docs.sparkSession,
        lambda texts: [simhash(text, shingle_words) for text in texts],
        text_bytes(),
        "long",
    )
    return materialize(
        docs.select("doc_id", *document_key(), fingerprint.alias("fingerprint"))
    )


def _find_group_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``component_id`` and ``leader`` document key for each fingerprint in a group with multiple rows."""
    min_key = F.min(struct(*DOCUMENT_KEY)).alias("leader")
    min_id = F.min("doc_id").alias("component_id")
    row_count = count("*").alias("rows")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key, min_id, row_count)
    )

    buckets = pigeonhole_buckets(distinct, _BITS, max_distance).groupBy(
        "bucket", "block"
    )
    candidate_buckets = buckets.agg(
        collect_list("fingerprint").alias("members")
    ).filter(size("members") > 1)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_bucket_edges(chunk, max_distance)
            for batch in batches
            for chunk in slice_by_bytes(batch)
        )

    edges = materialize(
        candidate_buckets.mapInArrow(build_edges, "a long, b long").distinct()
    )
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    components = materialize(
        with_component(nodes, edges).withColumnRenamed("node", "fingerprint")
    )

    labelled = lookup_join(distinct, components, ["fingerprint"], "left")
    labelled = materialize(
        labelled.filter(col("component").isNotNull() | (col("rows") > 1))
    )
    connected = labelled.filter(col("component").isNotNull())
    leaders = connected.groupBy("component").agg(
        *[F.min(name).alias(name) for name in ("leader", "component_id")]
    )
    exact_matches = labelled.filter(col("component").isNull()).drop("rows")
    return materialize(
        lookup_join(components, leaders, ["component"])
        .unionByName(exact_matches)
        .drop("component")
    )


def _build_bucket_edges(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Connect each bucket member to the smallest one in its component, so there are fewer edges than members."""
    sizes = buckets["members"].value_lengths().to_numpy()
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    members = buckets["members"].flatten().to_numpy()
    members = members[np.lexsort((members, bucket_ids))]
    bits = members.view(np.uint64)
    first_segments = buckets["block"].to_numpy()[bucket_ids]
    ends = np.cumsum(sizes)[bucket_ids]

    parents = np.arange(len(members))
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < ends[left]]
        differences = bits[left] ^ bits[left + offset]
        candidates = pigeonring_filter(differences, first_segments[left], max_distance)
        matches = left[
            candidates[np.bitwise_count(differences[candidates]) <= max_distance]
        ]
        _union_trees(parents, matches, matches + offset)
    non_roots = np.flatnonzero(parents != np.arange(len(members)))
    return pa.record_batch(
        {"a": members[non_roots], "b": members[_find_roots(parents, non_roots)]}
    )


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of each pair in a union-find forest, under the smaller root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
