"""A segmentation that is fitted once, saved, and used to label rows in later sessions.

The saved model is a table with one row per measure: the value that fills gaps, the scaling range and the measure's
coordinate of every centre. Labelling is a projection over these few numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators import impute, kmeans, scaling

SCHEMA = "place int, measure string, fill_value double, offset double, scale double, centres array<double>"


@dataclass(frozen=True)
class SegmentModel:
    fills: dict[str, float | None]
    scaler: scaling.FittedScaler
    #: Centres on the filled and scaled measures, in the order of ``fills``.
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        rows = [
            (i, c, fill, self.scaler.offsets[c], self.scaler.scales[c], [centre[i] for centre in self.centres])
            for i, (c, fill) in enumerate(self.fills.items())
        ]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        rows = sorted(spark.read.schema(SCHEMA).parquet(path).collect(), key=lambda r: r.place)
        scaler = scaling.FittedScaler({r.measure: r.offset for r in rows}, {r.measure: r.scale for r in rows})
        return cls({r.measure: r.fill_value for r in rows}, scaler, [list(c) for c in zip(*[r.centres for r in rows])])

    def label(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        """``df`` with its measures filled and scaled, and the number of the nearest centre (ties to the lower number).

        A row that still misses a measure, because nothing was known to fill it with, gets NULL.
        """
        ready = self.scaler.transform(impute.fill_missing(df, self.fills))
        return kmeans.KMeansModel(list(self.fills), self.centres).transform(ready, name)

    def centres_in_units(self, spark: SparkSession) -> DataFrame:
        """One row per segment: its centre in the measures' own units."""
        offsets, scales = self.scaler.offsets, self.scaler.scales
        rows = [(j, *(offsets[c] + x * scales[c] for c, x in zip(self.fills, centre))) for j, centre in enumerate(self.centres)]
        return spark.createDataFrame(rows, ", ".join(["cluster int", *[f"`{c}` double" for c in self.fills]]))


def fit_segments(df: DataFrame, measures: Sequence[str], k: int, seed: int = 0) -> SegmentModel:
    """Medians, ranges and ``k`` centres of the rows of ``df``, which should be training rows only."""
    fills = impute.fill_values(df, measures)
    filled = impute.fill_missing(df, fills)
    scaler = scaling.fit_minmax(filled, measures)
    model = kmeans.fit_kmeans(scaler.transform(filled), measures, k, seed=seed)
    return SegmentModel(fills, scaler, model.centres)
