"""URL allowlist and blocklist matching using hash prefix lookups."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from wardlens.llm.rows import unwrap_rows, wrap_rows
from wardlens.operators.joins import lookup_join
from wardlens.workspace import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_STEM_COLUMNS = ["stem_host", "stem_path"]


def apply_url_rules(
    pages: DataFrame, rules_df: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Match each ``url`` in ``pages`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules_df`` has the columns ``host``, ``path`` and ``verdict``, and can be any size. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence; ties go to block
    rules, then to the longer host. Unmatched URLs get a null ``rule`` and the ``default`` verdict.

    Each URL is expanded into its candidate combinations of host suffix and path prefix. These are equi-joined to the
    rules on the first ``prefix_bytes`` bytes of their SHA-256 digest, and matches are verified against the full
    digest. URLs that no rule could distinguish are deduplicated first, so a high-volume host does not cause skew.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. URLs can be any length, duplicate
    rows are preserved, empty input returns no rows, and existing columns with the four output names are overwritten.
    Rules with a missing host or an invalid verdict are ignored; a null rule path matches every path.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    valid_rules_df = materialize(_prepare_rules(rules_df))
    host_depths, path_lengths = map(
        sorted, valid_rules_df.agg(collect_set("depth"), collect_set("length")).first()
    )

    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    urls_df = wrap_rows(
        pages, _lower_ascii(host).alias("host"), path.alias("path")
    ).withColumns(
        {
            "stem_host": substring_index("host", ".", -max(host_depths, default=0)),
            "stem_path": substring("path", 1, max(path_lengths, default=0)),
        }
    )

    hash_prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    candidates_df = _build_lookup_digests(
        urls_df.select(*_STEM_COLUMNS).distinct(), host_depths, path_lengths
    ).select("*", hash_prefix)
    rule_index_df = valid_rules_df.select(
        hash_prefix, col("digest").alias("listed_digest"), "precedence"
    )
    matches_df = lookup_join(candidates_df, rule_index_df, ["prefix"]).filter(
        col("digest") == col("listed_digest")
    )
    best_matches_df = matches_df.groupBy(*_STEM_COLUMNS).agg(
        F.max("precedence").alias("winner")
    )
    best_matches_df = materialize(
        best_matches_df.select(*_STEM_COLUMNS, "winner.rule", "winner.verdict")
    )

    verdicts_df = lookup_join(
        urls_df, best_matches_df, _STEM_COLUMNS, "left"
    ).withColumn("verdict", coalesce("verdict", lit(default)))
    return unwrap_rows(verdicts_df, ["host", "path", "rule", "verdict"])


def _prepare_rules(rules_df: DataFrame) -> DataFrame:
    """Return the digest, host label count, path length and sortable precedence struct of each valid rule."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    precedence = struct(
        F.length(rule).alias("size"),
        "verdict",
        F.length(host).alias("host"),
        rule.alias("rule"),
    )
    return rules_df.filter((col("host") != "") & col("verdict").isin(*VERDICTS)).select(
        _digest(host, path).alias("digest"),
        size(split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
        precedence.alias("precedence"),
    )


def _build_lookup_digests(
    stems_df: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash every combination of host suffix and path prefix, limited to the depths and lengths used by the rules."""
    suffixes = transform(
        lit(host_depths).cast("array<int>"),
        lambda depth: _host_suffix(col("stem_host"), depth),
    )
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left("stem_path", length)
    )
    return (
        stems_df.withColumn("host_suffix", explode(array_distinct(suffixes)))
        .withColumn("path_prefix", explode(array_distinct(prefixes)))
        .select(
            *_STEM_COLUMNS,
            _digest(col("host_suffix"), col("path_prefix")).alias("digest"),
        )
    )


def _host_suffix(host: Column, num_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -num_labels)


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
