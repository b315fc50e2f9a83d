"""Remove exact and near-duplicate lines from a corpus using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.line_passages import line_sketches
from wardlens.llm.line_similarity import (
    fingerprint_bands,
    linked_lines,
    normalised_words,
)
from wardlens.llm.rows import DOCUMENT_KEY, document_key, unwrap_rows, wrap_rows
from wardlens.llm.sparse_join import sparse_join
from wardlens.operators import joins
from wardlens.operators.joins import bulky_join
from wardlens.workspace import materialize, materialize_and_clean_shuffle


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, max_distance: int = 3
) -> DataFrame:
    """Deduplicate similar lines in ``text`` across the corpus, and report the number removed in ``removed_lines``.

    Lines are split on ``\\n`` and normalized to lowercase words joined by spaces. Two lines match if their edit
    similarity is at least ``similarity``. Each connected component keeps its first occurrence, ordered by ``doc_id``
    and then position. Other occurrences are removed with their line break; the remaining text is unchanged.

    Candidate pairs are lines whose SimHash fingerprints differ in at most ``max_distance`` bits, or that share
    shingles. Every match is verified, but matches can be missed above 14 characters, especially if most words differ.

    Lines without a letter or digit are always kept, as are null and empty texts. A null ``doc_id`` sorts last, and a
    hash breaks ties between different texts with the same id. Rows with the same id and text count as one document and
    get the same result. Lines are never truncated for comparison, and empty input returns no rows. Other columns pass
    through, but an existing ``removed_lines`` column is overwritten.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = _deduplicate_rows(docs.select(*document_key(), "text"))
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("position", "text")
    )
    lines = lines.select(
        *DOCUMENT_KEY, "position", normalised_words(col("text")).alias("words")
    )
    lines = lines.withColumn("line", xxhash64("words"))
    bands = materialize_and_clean_shuffle(fingerprint_bands(lines, similarity))
    occurrences = bands.filter(col("band") == 0)

    location = struct(*DOCUMENT_KEY, "position")
    fingerprint = bit_or("bits").alias("fingerprint")
    copy_count = count_if(col("band") == 0).alias("copies")
    distinct_lines = materialize_and_clean_shuffle(
        bands.groupBy("line").agg(
            fingerprint, F.min(location).alias("first"), copy_count
        )
    )
    exact_canonical = distinct_lines.filter(col("copies") > 1).select(
        "line", col("first").alias("keeper")
    )
    sketches = _distinct_sketches(
        lines.withColumn("place", location), exact_canonical, similarity
    )
    matched_lines = linked_lines(
        distinct_lines,
        sketches,
        lambda df: _fetch_line_text(df, texts),
        similarity,
        max_distance,
    )

    first_per_component = matched_lines.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    fuzzy_canonical = bulky_join(
        matched_lines, first_per_component, ["component"]
    ).select("line", "keeper")
    canonical = materialize(
        fuzzy_canonical.unionByName(exact_canonical)
        .groupBy("line")
        .agg(F.min("keeper").alias("keeper"))
    )

    duplicates = bulky_join(occurrences, canonical, ["line"]).filter(
        location != col("keeper")
    )
    removals = duplicates.groupBy(*DOCUMENT_KEY).agg(
        collect_set("position").alias("removed")
    )
    return _remove_lines(docs, materialize_and_clean_shuffle(removals))


def _deduplicate_rows(texts: DataFrame) -> DataFrame:
    """Drop duplicate rows so that SimHash does not double-count words. Only rows with a duplicate id are shuffled."""
    duplicate_ids = materialize(
        texts.groupBy("doc").count().filter(col("count") > 1).select("doc")
    )
    if duplicate_ids.isEmpty():
        return texts
    unique_id_rows, duplicate_id_rows = (
        sparse_join(texts, duplicate_ids, ["doc"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_id_rows.unionByName(duplicate_id_rows.distinct())


def _distinct_sketches(
    lines: DataFrame, exact_canonical: DataFrame, similarity: float
) -> DataFrame:
    """Compute the sketches of each distinct line in one scan, without shuffling text.

    Exact duplicates are filtered out first if ``exact_canonical`` is small enough to broadcast. Otherwise the sketches
    are deduplicated afterwards.
    """
    exact_canonical = exact_canonical.withColumn("keeper", xxhash64("keeper"))
    can_broadcast = (
        joins.estimate_total_bytes(exact_canonical) < joins.broadcast_limit()
    )
    if can_broadcast:
        is_first_occurrence = coalesce(xxhash64("place") == col("keeper"), lit(True))
        lines = lines.join(broadcast(exact_canonical), "line", "left").filter(
            is_first_occurrence
        )
    sketches = line_sketches(
        lines.select("line", array_join("words", " ").alias("text")), similarity
    )
    return sketches if can_broadcast else sketches.distinct()


def _fetch_line_text(requested_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the normalized ``text`` of distinct lines from their first occurrences, with one lookup per document.

    The lookup table holds only positions. It avoids shuffling the documents, so it can use the full broadcast limit.
    """
    requested_lines = materialize_and_clean_shuffle(requested_lines)
    per_document = requested_lines.select("first.*").groupBy(*DOCUMENT_KEY)
    positions_by_doc = materialize(
        per_document.agg(collect_list("position").alias("positions"))
    )

    def extract_line(position: Column) -> Column:
        text = array_join(normalised_words(get("lines", position)), " ")
        return struct(
            struct(*DOCUMENT_KEY, position.alias("position")).alias("first"),
            text.alias("text"),
        )

    with joins.sharing_broadcasts(1):
        docs = sparse_join(texts, positions_by_doc, DOCUMENT_KEY).withColumn(
            "lines", split("text", "\n")
        )
    return requested_lines.join(
        docs.select(inline(transform("positions", extract_line))).hint("merge"), "first"
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    joined = sparse_join(
        wrap_rows(docs, *document_key()), removals, DOCUMENT_KEY, "left"
    )
    has_removals = col("removed").isNotNull()
    joined = joined.withColumn("lines", when(has_removals, split("row.text", "\n")))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    output_columns = {
        "text": when(has_removals, deduplicated_text).otherwise(col("row.text")),
        "removed_lines": when(has_removals, size("removed")).otherwise(0),
    }
    return unwrap_rows(joined.withColumns(output_columns), list(output_columns))
