"""Feature preparation: labelled bins, indicator columns, flags, sums and integer casts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.bins import cut
from tabulon.functions.missing import missing, present

# County of a property from its FIPS code: right-closed bins over these edges.
COUNTY_EDGES = (0, 6037.0, 6059.0, 6111.0)
COUNTY_LABELS = ("Los Angeles County", "Orange County", "Ventura County")

# Home size from finished square feet.
HOME_SIZE_EDGES = (0, 1800, 4000, 6000, 25000)
HOME_SIZE_LABELS = (
    "Small: 0 - 1799sqft",
    "Medium: 1800 - 3999sqft",
    "Large: 4000 - 5999sqft",
    "Extra-Large: 6000 - 25000sqft",
)

# Bedroom and bathroom count bins.
ROOM_EDGES = (0, 2, 4, 6, 15)
BEDROOM_LABELS = ("Small: 0-2 bedrooms", "Medium: 3-4 bedrooms", "Large: 5-6 bedrooms", "Extra-Large: 7-15 bedrooms")
BATHROOM_LABELS = ("Small: 0-2 bathrooms", "Medium: 3-4 bathrooms", "Large: 5-6 bathrooms", "Extra-Large: 8-15 bathrooms")


def cut_bins(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the label of the right-closed bin of ``column`` (NULL outside the edges or when missing)."""
    return df.withColumn(name, cut(F.col(column), present(df, column), edges, labels))


def dummy_encode(df: DataFrame, column: str, labels: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Add one boolean indicator ``<column>_<label>`` per label (without the first when ``drop_first``).

    Every listed label gets a column even if unused; a missing value gives all
    false; the source column stays.
    """
    chosen = labels[1:] if drop_first else labels
    return df.withColumns({f"{column}_{label}": F.coalesce(F.col(column) == F.lit(label), F.lit(False)) for label in chosen})


def binary_flag(df: DataFrame, column: str, value: str, name: str) -> DataFrame:
    """Replace ``column`` by ``name``: true exactly when it equals ``value``; NULL gives false."""
    return df.withColumn(name, F.col(column).eqNullSafe(F.lit(value))).drop(column)


def derive_sum(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add ``name = a + b``: NULL if either is NULL, otherwise NaN if either is NaN."""
    return df.withColumn(name, F.col(a) + F.col(b))


def cast_to_int(df: DataFrame, column: str) -> DataFrame:
    """Truncate ``column`` toward zero to a whole number; a missing value fails the job."""
    message = F.lit(f"missing value in {column} cannot be converted to an integer")
    return df.withColumn(
        column, F.when(missing(df, column), F.raise_error(message)).otherwise(F.col(column).cast("long")).cast("long")
    )


def county_code_bin(df: DataFrame, fips: str = "fips", name: str = "county_code_bin") -> DataFrame:
    return cut_bins(df, fips, COUNTY_EDGES, COUNTY_LABELS, name)


def data_prep(df: DataFrame) -> DataFrame:
    """County, home-size, room-total and room-count features of a cleaned housing table."""
    out = county_code_bin(df)
    out = dummy_encode(out, "county_code_bin", COUNTY_LABELS)
    out = cut_bins(out, "calculatedfinishedsquarefeet", HOME_SIZE_EDGES, HOME_SIZE_LABELS, "home_sizes")
    out = derive_sum(out, "bedroomcnt", "bathroomcnt", "total_rooms")
    out = cut_bins(out, "bedroomcnt", ROOM_EDGES, BEDROOM_LABELS, "bedroom_bins")
    return cut_bins(out, "bathroomcnt", ROOM_EDGES, BATHROOM_LABELS, "bathroom_bins")
