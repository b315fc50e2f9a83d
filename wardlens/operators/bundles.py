"""Frequent itemset mining over complaint types reported for the same tax lot."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
    year,
)

from wardlens.functions.numbers import sum_if
from wardlens.functions.text import contains_text
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import global_aggregate
from wardlens.workspace import materialize


def service_bundles(
    requests: DataFrame,
    kind: str,
    min_percent: int = 2,
    min_baskets: int = 3,
    max_size: int = 3,
) -> DataFrame:
    """Find itemsets of other complaint types that frequently co-occur with ``kind``.

    A basket is the set of complaint types for one tax lot in one year. An itemset is frequent if it appears in at
    least ``min_percent`` percent of the baskets containing ``kind``, and in at least ``min_baskets`` of them. Each
    result row has the itemset's types (``type_1`` onwards), its basket count overall (``baskets``) and with ``kind``
    (``with_kind``), and the ``confidence`` and ``lift`` of the association rule from ``kind`` to the itemset.

    Itemsets grow one item at a time, as in the Apriori algorithm. Infrequent items are pruned from each basket,
    identical baskets are aggregated into one weighted row, and only frequent itemsets are extended.
    """
    is_kind = contains_text("complaint_type", kind)
    items = materialize(
        requests.dropna(subset=["bbl", "created_date", "complaint_type"])
        .select(
            "bbl",
            year("created_date").alias("year"),
            when(~is_kind, col("complaint_type")).alias("item"),
        )
        .distinct()
    )
    basket_keys = ["bbl", "year"]
    is_antecedent = col("item").isNull()
    cooccurrences = materialize(
        items.join(
            items.filter(is_antecedent).select(*basket_keys), basket_keys, "left_semi"
        )
        .groupBy("item")
        .count()
    )
    antecedent_count = cooccurrences.agg(sum_if(is_antecedent, "count")).first()[0]
    min_count = max(min_baskets, math.ceil(antecedent_count * min_percent / 100))

    frequent_items = cooccurrences.filter(col("count") >= min_count).select(
        "item", col("item").alias("common_item")
    )
    baskets = materialize(
        lookup_join(items, frequent_items, ["item"], "left")
        .groupBy(*basket_keys)
        .agg(
            sort_array(collect_list("common_item")).alias("rest"),
            F.max(is_antecedent).alias("has_kind"),
        )
        .groupBy("rest", "has_kind")
        .count()
    )
    total_baskets = global_aggregate(baskets, F.sum("count"))

    candidates = baskets.withColumn("bundle", array().cast("array<string>"))
    itemsets = None
    for size in range(1, max_size + 1):
        candidates = candidates.select(
            "*", posexplode("rest").alias("index", "item")
        ).select(
            array_append("bundle", col("item")).alias("bundle"),
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
            "has_kind",
            "count",
        )
        frequent_itemsets = (
            candidates.groupBy("bundle")
            .agg(
                F.sum("count").alias("baskets"),
                sum_if(col("has_kind"), "count").alias("with_kind"),
            )
            .filter(col("with_kind") >= min_count)
        )
        # Skip pruning for single items (already frequent) and for the largest itemsets (never extended).
        if 1 < size < max_size:
            frequent_itemsets = materialize(frequent_itemsets)
            candidates = lookup_join(
                candidates, frequent_itemsets.select("bundle"), ["bundle"], "left_semi"
            )
        itemsets = (
            frequent_itemsets if itemsets is None else itemsets.union(frequent_itemsets)
        )

    confidence = try_divide("with_kind", lit(antecedent_count))
    return itemsets.select(
        *[get("bundle", i).alias(f"type_{i + 1}") for i in range(max_size)],
        "baskets",
        "with_kind",
        confidence.alias("confidence"),
        (confidence / try_divide("baskets", total_baskets)).alias("lift"),
    )
