"""Demand per building, keyed by tax lot (``bbl``). The key is skewed: one lot may hold a large share of requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from wardlens.functions.geo import has_finite_coordinates
from wardlens.operators.grid import LOCATION, count_locations
from wardlens.operators.joins import skew_join
from wardlens.operators.ranking import top_per_group
from wardlens.workspace import materialize


def has_valid_coordinates() -> Column:
    """Check whether a request has finite coordinates other than the placeholder (0, 0)."""
    return has_finite_coordinates() & ((col("latitude") != 0) | (col("longitude") != 0))


def get_most_frequent_coordinates(requests: DataFrame) -> DataFrame:
    """Return each lot's most frequent valid coordinates, breaking ties by lowest latitude, then longitude."""
    counts = count_locations(
        requests.filter(has_valid_coordinates() & col("bbl").isNotNull()), ["bbl"]
    )
    return top_per_group(counts, ["bbl"], [desc("requests"), *LOCATION], 1).select(
        "bbl", *LOCATION
    )


def impute_coordinates(requests: DataFrame) -> DataFrame:
    """Return requests lacking valid coordinates, set to their lot's mode or null; ``filled`` flags imputed rows."""
    missing_coordinates = requests.filter(~has_valid_coordinates()).drop(*LOCATION)
    imputed = skew_join(
        missing_coordinates, get_most_frequent_coordinates(requests), ["bbl"], "left"
    )
    return imputed.select(
        *requests.columns, col("latitude").isNotNull().alias("filled")
    )


def top_lots(requests: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` lots by complaints per borough, with their most frequent address and cumulative share."""
    lot_keys = ["borough", "bbl"]
    address_sort_key = when(
        col("incident_address").isNotNull(), struct(-col("count"), "incident_address")
    )
    lots = materialize(
        requests.dropna(subset=lot_keys)
        .groupBy(*lot_keys, "incident_address")
        .count()
        .groupBy(*lot_keys)
        .agg(
            F.min(address_sort_key)["incident_address"].alias("address"),
            F.sum("count").alias("complaints"),
        )
    )
    borough_totals = lots.groupBy("borough").agg(F.sum("complaints").alias("total"))
    ranked_lots = top_per_group(lots, ["borough"], [desc("complaints"), "bbl"], k).join(
        borough_totals, "borough"
    )
    cumulative_share = F.sum("complaints").over(
        Window.partitionBy("borough").orderBy("place")
    ) / col("total")
    return ranked_lots.select(
        "borough",
        "place",
        "bbl",
        "address",
        "complaints",
        cumulative_share.alias("cumulative_share"),
    )
