"""Entity resolution for complaint type labels that refer to the same service.

Labels are linked by three rules:

* They differ only in case, accents, whitespace or punctuation.
* A rare label is at edit distance 1 from a common one and, if short, also shares its agencies and descriptors.
* One was retired as the other was introduced, with a similar volume and distribution of agencies and descriptors.

Similar labels that are in use concurrently, such as ``Elevator`` and ``Elevator Door``, are not merged.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    overlay,
    regexp_replace,
    replace,
    sequence,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardlens.functions.times import month_index
from wardlens.models.type_guess import with_known_type
from wardlens.operators.components import with_component
from wardlens.operators.ranking import global_aggregate, top_per_group
from wardlens.workspace import materialize

# Maximum frequency of a typo relative to the correct label. Labels with digits differ by one character on purpose.
_MAX_TYPO_SHARE = 0.05

# Valid words shorter than this are often one edit apart, so edit distance alone is not enough to match them.
_MIN_FUZZY_MATCH_LENGTH = 7

# Share of requests trimmed as outliers from each end of a label's active period.
_OUTLIER_SHARE = 0.005

# A label counts as retired (or new) if it has at least this many active months and the inactivity after (or before)
# them is significant at this p-value. Count months rather than requests, which are bursty and contain duplicates.
_MIN_ACTIVE_MONTHS = 6
_INACTIVITY_P_VALUE = 1e-4

# A successor must start within this multiple of the typical gap between active months.
_TRANSITION_GAPS = 3

# Successor thresholds: monthly volume ratio, and Bhattacharyya coefficient of the (agency, descriptor) distributions.
_MAX_VOLUME_RATIO = 3.0
_MIN_SIMILARITY = 0.8

# Maps accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def service_trends(requests: DataFrame) -> DataFrame:
    """Return one row per raw label and year, mapped to its ``service``.

    The service name is its current label, trimmed and lower-cased. ``link`` describes how the label relates to that
    name: ``same``, ``respelled``, ``renamed``, or ``missing`` for a placeholder, which has no service. ``requests``
    is the label's yearly row count and ``service_requests`` is the yearly total across all of the service's labels.
    """
    month = month_index("created_date").alias("month")
    counts = requests.groupBy("complaint_type", "agency", "descriptor", month).count()
    counts = materialize(
        with_known_type(counts).withColumn(
            "spelling", _normalize_label(col("known_type"))
        )
    )
    stems = materialize(_map_canonical_spellings(counts))
    stem_counts = counts.join(stems, "spelling", "left")
    services = _resolve_rename_chains(materialize(stem_counts.dropna(subset="stem")))
    link = (
        when(col("service").isNull(), "missing")
        .when(col("stem") != col("current_stem"), "renamed")
        .when(lower("complaint_type") == col("service"), "same")
        .otherwise("respelled")
    )
    return (
        stem_counts.groupBy(
            "complaint_type", "stem", floor(col("month") / 12).cast("int").alias("year")
        )
        .agg(F.sum("count").alias("requests"))
        .join(services, "stem", "left")
        .select("service", "year", "complaint_type", link.alias("link"), "requests")
        .withColumn(
            "service_requests",
            F.sum("requests").over(Window.partitionBy("service", "year")),
        )
    )


def _normalize_label(label: Column) -> Column:
    unaccented = translate(
        label, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_replace(
        replace(unaccented, lit("&"), lit("and")), r"[^\p{L}\p{N}]+", ""
    )


def _map_canonical_spellings(counts: DataFrame) -> DataFrame:
    """Map each ``spelling`` to its canonical ``stem``: the common spelling if it is a typo, otherwise itself.

    Spellings one edit apart share a single-deletion variant, so candidates come from an equi-join on those variants.
    A short spelling must also have most of its rows in (agency, descriptor) pairs shared with the common spelling.
    """
    profiles = counts.dropna(subset="spelling").groupBy(
        "spelling", array("agency", "descriptor").alias("work")
    )
    profiles = profiles.agg(F.sum("count").alias("part"))
    spellings = profiles.groupBy("spelling").agg(F.sum("part").alias("rows"))
    spelling = col("spelling")
    deletion_hashes = transform(
        sequence(lit(1), length(spelling) + 1),
        lambda pos: xxhash64(overlay(spelling, lit(""), pos, 1)),
    )
    without_digits = spellings.filter(~spelling.rlike(r"\d"))
    variants = materialize(
        without_digits.select(
            "rows",
            xxhash64(spelling).alias("id"),
            explode(deletion_hashes).alias("form"),
        )
    )
    most_frequent = variants.groupBy("form").agg(
        F.max(struct("rows", "id")).alias("common")
    )
    spelling_lookup = spellings.select(xxhash64(spelling), "spelling")
    candidates = materialize(
        variants.join(most_frequent, "form")
        .filter(col("rows") <= col("common.rows") * _MAX_TYPO_SHARE)
        .select(
            "id",
            "rows",
            col("common.id").alias("meant_id"),
            col("common.rows").alias("meant_rows"),
        )
        .distinct()
        .join(spelling_lookup.toDF("id", "spelling"), "id")
        .join(spelling_lookup.toDF("meant_id", "meant"), "meant_id")
        .filter(levenshtein(spelling, "meant", 1) == 1)
    )
    profile_matches = (
        candidates.join(profiles, "spelling")
        .join(profiles.select(spelling.alias("meant"), "work"), ["meant", "work"])
        .groupBy(*candidates.columns)
        .agg(F.sum("part").alias("shared"))
        .filter(2 * col("shared") > col("rows"))
    )
    confirmed = candidates.filter(length(spelling) >= _MIN_FUZZY_MATCH_LENGTH).union(
        profile_matches.drop("shared")
    )
    corrections = confirmed.groupBy("spelling").agg(
        F.max(struct("meant_rows", "meant"))["meant"].alias("meant")
    )
    return spellings.join(corrections, "spelling", "left").select(
        "spelling", coalesce("meant", "spelling").alias("stem")
    )


def _resolve_rename_chains(stem_counts: DataFrame) -> DataFrame:
    """Map each ``stem`` to the ``current_stem`` at the end of its rename chain, whose label becomes the ``service``."""
    label_counts = stem_counts.groupBy("stem", "known_type").agg(
        F.sum("count").alias("rows")
    )
    stems = materialize(
        top_per_group(label_counts, ["stem"], [desc("rows"), "known_type"], 1)
        .join(_summarize_active_periods(stem_counts), "stem", "left")
        .withColumn("node", monotonically_increasing_id())
    )
    latest = F.max(struct("start", "stem", "known_type")).over(
        Window.partitionBy("component")
    )
    components = with_component(
        stems, _find_successor_edges(stems, stem_counts)
    ).withColumn("latest", latest)
    return components.select(
        "stem",
        col("latest.stem").alias("current_stem"),
        col("latest.known_type").alias("service"),
    )


def _summarize_active_periods(stem_counts: DataFrame) -> DataFrame:
    """Return each stem's ``start`` and ``end`` month, with the monthly ``rate`` and ``active_months`` between them."""
    stem_window = Window.partitionBy("stem")
    monthly_counts = (
        stem_counts.dropna(subset="month")
        .groupBy("stem", "month")
        .agg(F.sum("count").alias("rows"))
    )
    cumulative_share = F.sum("rows").over(stem_window.orderBy("month")) / F.sum(
        "rows"
    ).over(stem_window)
    start, end = (
        F.min(when(col("progress") >= share, col("month")))
        for share in (_OUTLIER_SHARE, 1 - _OUTLIER_SHARE)
    )
    return (
        monthly_counts.withColumn("progress", cumulative_share)
        .groupBy("stem")
        .agg(
            start.alias("start"),
            end.alias("end"),
            (F.sum("rows") / (end - start + 1)).alias("rate"),
            (
                count_if(col("progress").between(_OUTLIER_SHARE, 1 - _OUTLIER_SHARE))
                + 1
            ).alias("active_months"),
        )
    )


def _find_successor_edges(stems: DataFrame, stem_counts: DataFrame) -> DataFrame:
    """Return edges from a retired stem ``a`` to its successor ``b``, keeping mutual best matches."""
    start, end = col("start"), col("end")
    established = stems.filter(col("active_months") >= _MIN_ACTIVE_MONTHS)
    activity_rate = least(col("active_months"), end - start + 1) / (end - start + 2)
    profiles = stem_counts.groupBy(
        "stem", array("agency", "descriptor").alias("work")
    ).agg(F.sum("count").alias("part"))
    profiles = profiles.withColumn(
        "part", col("part") / F.sum("part").over(Window.partitionBy("stem"))
    )

    def build_candidates(
        alias: str, inactive_months: Column, month: Column, year_offsets: list[int]
    ) -> DataFrame:
        candidates = established.filter(
            F.pow(1 - activity_rate, inactive_months) <= _INACTIVITY_P_VALUE
        )
        label_stats = struct(
            "node", month.alias("month"), "rate", (1 / activity_rate).alias("gap")
        ).alias(alias)
        return (
            candidates.join(profiles, "stem")
            .withColumn(
                "year",
                explode(
                    array(*[floor(month / 12) + offset for offset in year_offsets])
                ),
            )
            .select("work", "year", label_stats, col("part").alias(f"{alias}_part"))
        )

    retired = build_candidates(
        "old", global_aggregate(established, F.max(end)) - end, end, [-1, 0, 1]
    )
    introduced = build_candidates(
        "new", start - global_aggregate(established, F.min(start)), start, [0]
    )
    old, new = col("old"), col("new")
    # Allow a wider window for rare labels, whose first and last requests date the transition less precisely.
    in_transition_window = F.abs(new["month"] - old["month"]) <= _TRANSITION_GAPS * (
        old["gap"] + new["gap"] - 1
    )
    has_similar_volume = (new["rate"] / old["rate"]).between(
        1 / _MAX_VOLUME_RATIO, _MAX_VOLUME_RATIO
    )
    matches = (
        retired.join(introduced, ["work", "year"])
        .filter(
            in_transition_window & has_similar_volume & (old["node"] != new["node"])
        )
        .groupBy(old["node"].alias("a"), new["node"].alias("b"))
        .agg(F.sum(sqrt(col("old_part") * col("new_part"))).alias("likeness"))
        .filter(col("likeness") >= _MIN_SIMILARITY)
    )
    for group_col, match_col in (("a", "b"), ("b", "a")):
        matches = top_per_group(matches, [group_col], [desc("likeness"), match_col], 1)
    return matches.select("a", "b")
