"""Housing workflow: acquire one enriched row per parcel, then profile and prepare it.

The acquisition joins property records to each parcel's last transaction up to a
cut-off date and to seven code lookups:

* transactions are first grouped by (parcel, logerror) keeping each group's
  latest date, and groups dated after the cut-off are dropped;
* the best remaining group per parcel (latest date, then smallest logerror) and
  the best property record per parcel (largest id, with a location) are each
  reduced to one row per parcel *before* the join, with map-side combined
  aggregates, so a parcel holding a large share of all transactions never
  becomes one oversized task;
* the two one-row-per-parcel sides meet in one join: a broadcast while the
  planner's size estimate of the transaction side is small, otherwise a
  sort-merge join on parcelid with both sides already hash-partitioned by it;
  the planner broadcasts the lookups by their size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.missing import clean, present
from tabulon.operators import aggregates, distributions, features, joins, kmeans, profile, relational, scaling, sparse, stats
from tabulon.operators.aggregates import first_by_order, group_max
from tabulon.operators.relational import filter_required_cutoff
from tabulon.session import fresh_shared_path, shared_path
from tabulon.sources.csv import read_csv, write_csv
from tabulon.sources.extract import cached_extract, files_state, input_digest
from tabulon.sources.jdbc import identifier_quoting, materialize_query, read_jdbc
from tabulon.sources.schemas import HOUSING_TABLES, LOOKUPS, PREDICTIONS, PROPERTIES
from tabulon.sources.tables import read_table, read_tables, table_path

# The last transaction counted is on or before this date.
CUTOFF = "2017-12-31"
KMEANS_SEED = 123
# Bump when the extract's definition changes, so old saved extracts are not reused.
EXTRACT_VERSION = "1"

EXTRACT_SCHEMA = T.StructType(
    PROPERTIES.fields
    + [PREDICTIONS["logerror"], PREDICTIONS["transactiondate"]]
    + [T.StructField(desc, T.StringType(), True) for _, _, desc in LOOKUPS]
)


def transaction_groups(predictions: DataFrame) -> DataFrame:
    """Latest non-null date per (parcelid, logerror); null logerror values form one group."""
    return group_max(predictions, ["parcelid", "logerror"], "transactiondate")


def best_group_per_parcel(groups: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Per parcel, the kept group (dated on or before ``cutoff``) with the latest date, then smallest logerror."""
    kept = filter_required_cutoff(groups, [], "transactiondate", cutoff)
    order = [-F.unix_date("transactiondate"), F.col("logerror").isNull(), F.col("logerror")]
    return first_by_order(kept, "parcelid", order, ["logerror", "transactiondate"])


def located_properties(properties: DataFrame) -> DataFrame:
    """Property records whose latitude and longitude are both present."""
    return properties.where(present(properties, "latitude") & present(properties, "longitude"))


def newest_record_per_parcel(properties: DataFrame) -> DataFrame:
    """One property record per parcel: the one with the largest id (exact copies are one record)."""
    w = Window.partitionBy("parcelid").orderBy(F.col("id").desc())
    return properties.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def lookup_specs(tables: dict[str, DataFrame]) -> list[tuple[DataFrame, str, str]]:
    return [(tables[name], key, desc) for name, key, desc in LOOKUPS]


def latest_enriched(tables: dict[str, DataFrame], cutoff: str = CUTOFF) -> DataFrame:
    """One row per parcel: its newest located property record, last transaction and lookup descriptions."""
    best = best_group_per_parcel(transaction_groups(tables["predictions"]), cutoff)
    records = newest_record_per_parcel(located_properties(tables["properties"]))
    joined = records.join(best, "parcelid", "inner").select(*PROPERTIES.fieldNames(), "logerror", "transactiondate")
    return joins.join_lookups(joined, lookup_specs(tables))


def housing_query(tables: dict[str, DataFrame], cutoff: str = CUTOFF) -> DataFrame:
    """The nine-table housing query before deduplication.

    Every located property row paired with every kept (parcel, logerror) group
    of its parcel, plus the lookup descriptions.
    """
    groups = filter_required_cutoff(transaction_groups(tables["predictions"]), [], "transactiondate", cutoff)
    joined = located_properties(tables["properties"]).join(groups, "parcelid", "inner")
    joined = joined.select(*PROPERTIES.fieldNames(), "logerror", "transactiondate")
    return joins.join_lookups(joined, lookup_specs(tables))


def excluded_parcels(properties: DataFrame, predictions: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Every parcel of either table that :func:`latest_enriched` leaves out, with the first reason that applies."""
    located = present(properties, "latitude") & present(properties, "longitude")
    records = properties.groupBy("parcelid").agg(F.max(located).alias("located"))
    in_time = F.coalesce(F.col("transactiondate") <= F.lit(cutoff).cast("date"), F.lit(False))
    sales = transaction_groups(predictions).groupBy("parcelid").agg(F.max(in_time).alias("in_time"))
    reason = (
        F.when(F.col("located").isNull(), "no property record")
        .when(~F.col("located"), "no location")
        .when(F.col("in_time").isNull(), "no transaction")
        .when(~F.col("in_time"), "outside the cut-off")
    )
    return records.join(sales, "parcelid", "full_outer").select("parcelid", reason.alias("reason")).where("reason is not null")


def extract_path(spark: SparkSession, data_dir: str) -> str:
    """Default location of the housing extract built from the files that ``data_dir`` holds now."""
    files = files_state(spark, *[table_path(data_dir, t) for t in HOUSING_TABLES])
    digest = input_digest(*files, CUTOFF, EXTRACT_VERSION)
    return shared_path(spark, "extracts", f"housing-{digest}")


def cached_source(spark: SparkSession, data_dir: str, path: str | None = None, fresh: bool = False) -> DataFrame:
    """The saved housing extract if complete; otherwise build it, save it and return it."""
    target = path or extract_path(spark, data_dir)

    def build() -> DataFrame:
        return latest_enriched(read_tables(spark, data_dir, *HOUSING_TABLES))

    return cached_extract(spark, target, build, schema=EXTRACT_SCHEMA, fresh=fresh)


def acquire_latest_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parcel with its property record, last transaction up to the cut-off and lookups.

    The result is saved as an extract with a completion marker; later calls
    (and reruns after a failure) reuse a complete extract.
    """
    return cached_source(spark, data_dir)


def housing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the housing extract, the input of the housing profiling and statistics jobs."""
    return cached_source(spark, data_dir)


def properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "properties")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


# ---------------------------------------------------------------------------
# Jobs over the raw property records and transactions.


def join_aggregated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records inner-joined to transactions aggregated per (parcel, logerror), no filters."""
    t = read_tables(spark, data_dir, "properties", "predictions")
    return joins.join_aggregated_facts(t["properties"], transaction_groups(t["predictions"]), "parcelid")


def join_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property record with the seven code descriptions."""
    t = read_tables(spark, data_dir, "properties", *[name for name, _, _ in LOOKUPS])
    return joins.join_lookups(t["properties"], lookup_specs(t))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records projected to a feature subset."""
    cols = ["id", "parcelid", "bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt"]
    return relational.select_columns(properties(spark, data_dir), cols)


# Columns the housing preparation drops: derived, mostly empty or replaced by features.
PREP_DROP = ["censustractandblock", "finishedsquarefeet12", "buildingqualitytypeid", "heatingorsystemtypeid", "propertyzoningdesc", "unitcnt"]


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records without the preparation's drop list (an unknown name fails)."""
    return relational.drop_columns(properties(spark, data_dir), PREP_DROP)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(properties(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_info(properties(spark, data_dir))


def missing_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_per_column(properties(spark, data_dir))


def missing_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_per_row(properties(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land-use code frequencies, most frequent first."""
    return profile.value_counts(properties(spark, data_dir), "propertylandusetypeid")


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_unique_counts(properties(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse.drop_sparse_columns(properties(spark, data_dir), 0.5)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse.drop_sparse_rows(properties(spark, data_dir), 0.7)


def handle_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse.handle_missing_values(properties(spark, data_dir), 0.5, 0.5)


# Land-use codes of single-unit homes.
SINGLE_UNIT_CODES = (261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_in_list(properties(spark, data_dir), "propertylandusetypeid", SINGLE_UNIT_CODES)


def filter_null_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_null_tolerant(properties(spark, data_dir))


def single_units(df: DataFrame) -> DataFrame:
    """Single-unit land use, bedrooms and bathrooms, at most one unit (or unknown), over 400 square feet."""
    return relational.filter_null_tolerant(relational.filter_in_list(df, "propertylandusetypeid", SINGLE_UNIT_CODES))


def single_unit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_units(housing_extract(spark, data_dir))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records by tax value, highest first, missing last, with their position."""
    df = properties(spark, data_dir).select("id", "parcelid", "taxvaluedollarcnt")
    return relational.sort_rows(df, "taxvaluedollarcnt", ascending=False, tiebreak="id")


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    df = properties(spark, data_dir)
    return relational.head(df, [F.col("id").asc()], 5).withColumn("position", F.col("position").cast("int"))


def head_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.head_transposed(properties(spark, data_dir), [F.col("id").asc()], 5)


def cut_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    df = properties(spark, data_dir).select("id", "bedroomcnt")
    return features.cut_bins(df, "bedroomcnt", features.ROOM_EDGES, features.BEDROOM_LABELS, "bedroom_bins")


def derive_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    df = properties(spark, data_dir).select("id", "bedroomcnt", "bathroomcnt")
    return features.derive_sum(df, "bedroomcnt", "bathroomcnt", "total_rooms")


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip codes of the records that have one, truncated to whole numbers."""
    df = properties(spark, data_dir).select("id", "regionidzip")
    return features.cast_to_int(df.where(present(df, "regionidzip")), "regionidzip")


def extract_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels that the housing extract leaves out, with the reason; the number per reason is saved beside them."""
    folder = fresh_shared_path(spark, "extract-exclusions")
    save_reports(folder, {"parcels": excluded_parcels(properties(spark, data_dir), predictions(spark, data_dir))})
    parcels = spark.read.parquet(f"{folder}/parcels")
    save_reports(folder, {"reasons": parcels.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))})
    return parcels


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel: property-record count and transaction count side by side (parcels of either table)."""
    t = read_tables(spark, data_dir, "properties", "predictions")
    records = aggregates.key_counts(t["properties"], "parcelid", "n_records")
    trans = aggregates.key_counts(t["predictions"], "parcelid", "n_transactions")
    return joins.attach_columns(records, trans, "parcelid")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the property records as a headed CSV folder and read them back with their schema."""
    target = fresh_shared_path(spark, "csv-properties")
    write_csv(properties(spark, data_dir), target)
    return read_csv(spark, target, PROPERTIES)


# ---------------------------------------------------------------------------
# Jobs over the one-row-per-parcel extract.


def with_county(df: DataFrame) -> DataFrame:
    return features.county_code_bin(df)


HISTOGRAM_BINS = {"bedroomcnt": 10, "calculatedfinishedsquarefeet": 100, "logerror": 100, "taxvaluedollarcnt": 100}


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(housing_extract(spark, data_dir), HISTOGRAM_BINS)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of logerror per county."""
    return distributions.boxplot_stats(with_county(housing_extract(spark, data_dir)), "logerror", "county_code_bin")


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished area against logerror by county on a 50 x 50 grid."""
    df = with_county(housing_extract(spark, data_dir))
    return distributions.scatter_density(df, "calculatedfinishedsquarefeet", "logerror", "county_code_bin", 50)


def zip_logerror_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of logerror per zip code."""
    return distributions.boxplot_stats(_zip(housing_extract(spark, data_dir)), "logerror", "regionidzip", slack=1e-9)


def binned_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes per county, home-size, bedroom and bathroom bin, empty bins included."""
    labels = {
        "county_code_bin": features.COUNTY_LABELS,
        "home_sizes": features.HOME_SIZE_LABELS,
        "bedroom_bins": features.BEDROOM_LABELS,
        "bathroom_bins": features.BATHROOM_LABELS,
    }
    return profile.label_counts(features.data_prep(housing_extract(spark, data_dir)), labels)


def _zip(df: DataFrame) -> DataFrame:
    """Rows with a zip code, the code truncated to a whole number."""
    return features.cast_to_int(df.where(present(df, "regionidzip")), "regionidzip")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logerror per zip code."""
    return aggregates.group_mean(_zip(housing_extract(spark, data_dir)), "regionidzip", "logerror", "mean_logerror")


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson_test(housing_extract(spark, data_dir), "calculatedfinishedsquarefeet", "logerror")


def county_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    df = housing_extract(spark, data_dir)
    df = df.withColumn("fips", clean(df, "fips"))
    return stats.pearson_test(df, "calculatedfinishedsquarefeet", "logerror", by=["fips"])


def zip_logerror_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip, a one-sample t test of its logerror against the overall mean."""
    df = housing_extract(spark, data_dir)
    zip_code = F.when(present(df, "regionidzip"), F.col("regionidzip").cast("long"))
    return stats.group_ttest(df, "logerror", zip_code, "regionidzip")


def county_logerror_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    df = housing_extract(spark, data_dir)
    return stats.one_way_anova(df.withColumn("fips", clean(df, "fips")), "logerror", "fips")


def logerror_age_partial_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    df = housing_extract(spark, data_dir)
    return stats.partial_correlation(df, "logerror", "yearbuilt", "calculatedfinishedsquarefeet")


CLUSTER_FEATURES = ["latitude", "longitude", "calculatedfinishedsquarefeet"]


def housing_cluster_logerror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of single-unit homes by location and size, with the mean logerror of each.

    The homes' labels and a one-way analysis of variance of logerror between the clusters are saved as report tables.
    """
    homes = single_unit_filter(spark, data_dir)
    scaler = scaling.fit_minmax(homes, CLUSTER_FEATURES)
    scaled = scaler.transform(homes.select("parcelid", "logerror", *CLUSTER_FEATURES, F.struct(*CLUSTER_FEATURES).alias("home")))
    model = kmeans.fit_kmeans(scaled, CLUSTER_FEATURES, 3, seed=KMEANS_SEED)
    folder = fresh_shared_path(spark, "housing-clusters")
    save_reports(folder, {"labels": model.transform(scaled).select("parcelid", "cluster", "home.*", clean(scaled, "logerror").alias("logerror"))})
    labels = spark.read.parquet(f"{folder}/labels")
    save_reports(folder, {"anova": stats.one_way_anova(labels, "logerror", "cluster")})
    return labels.groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in CLUSTER_FEATURES], F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_logerror")
    )


def housing_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract, keep single-unit homes, drop sparse columns then rows, profile again.

    The profiles of the raw extract and the cleaned rows are saved as report
    tables in a new folder; the cleaned rows are saved as a table and re-read. Returns the
    missing-value profile per column of the cleaned rows.
    """
    raw = housing_extract(spark, data_dir)
    folder = fresh_shared_path(spark, "housing-cleaning-report")
    save_reports(
        folder,
        {
            "raw_summary_info": profile.summary_info(raw),
            "raw_missing_per_column": profile.missing_per_column(raw),
            "raw_missing_per_row": profile.missing_per_row(raw),
        },
    )
    cleaned = sparse.handle_missing_values(single_units(raw), 0.5, 0.5)
    cleaned.write.mode("overwrite").parquet(f"{folder}/cleaned")
    kept = spark.read.parquet(f"{folder}/cleaned")
    save_reports(folder, {"cleaned_missing_per_row": profile.missing_per_row(kept)})
    return profile.missing_per_column(kept)


def save_reports(folder: str, tables: dict[str, DataFrame]) -> None:
    """Save small report tables side by side under ``folder``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")


def housing_database_query(quote: Callable[[str], str], cutoff: str = CUTOFF) -> str:
    """The nine-table housing query in standard SQL, for a database holding the raw tables.

    ``quote`` delimits column names the way the database does, as Spark's JDBC writer creates them.
    """
    q = quote
    props = ", ".join(f"p.{q(c)}" for c in PROPERTIES.fieldNames())
    descs = ", ".join(f"l{i}.{q(desc)}" for i, (_, _, desc) in enumerate(LOOKUPS))
    lookups = "\n".join(
        f"LEFT JOIN {table} l{i} ON l{i}.{q(key)} = p.{q(key)}" for i, (table, key, _) in enumerate(LOOKUPS)
    )
    return (
        f"SELECT {props}, g.{q('logerror')}, g.{q('transactiondate')}, {descs}\n"
        f"FROM properties p\n"
        f"JOIN (SELECT {q('parcelid')}, {q('logerror')}, MAX({q('transactiondate')}) AS {q('transactiondate')}\n"
        f"      FROM predictions GROUP BY {q('parcelid')}, {q('logerror')}) g ON g.{q('parcelid')} = p.{q('parcelid')}\n"
        f"{lookups}\n"
        f"WHERE p.{q('latitude')} IS NOT NULL AND p.{q('longitude')} IS NOT NULL\n"
        f"  AND g.{q('transactiondate')} <= DATE('{cutoff}')"
    )


def read_housing_query(spark: SparkSession, url: str, properties: dict[str, str] | None = None, partitions: int = 4) -> DataFrame:
    """Run the housing query inside the database at ``url``; read the result in parallel ranges of ``id``.

    The query runs once, in the database, into a result table of its own;
    the parallel range reads then scan that table instead of re-running the
    joins per range.
    """
    table = f"housing_result_{uuid.uuid4().hex[:12]}"
    materialize_query(spark, url, housing_database_query(identifier_quoting(spark, url)), table, properties)
    return read_jdbc(spark, url, table, "id", partitions, properties)


# Columns the full preparation drops from the extract before handling missing values.
PREP_DROP_WITH_DESCRIPTIONS = [*PREP_DROP, "heatingorsystemdesc"]


def data_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready housing rows: drop derived columns, drop sparse columns and rows, add features.

    Single-unit homes of the extract lose the preparation's drop list, then
    sparse columns and rows (fractions 0.5 and 0.5), and gain the county bin
    with indicator columns for the counties after the first, a home-size bin,
    the bedroom-plus-bathroom total and bedroom and bathroom bins.
    """
    df = relational.drop_columns(single_units(housing_extract(spark, data_dir)), PREP_DROP_WITH_DESCRIPTIONS)
    kept = sparse.handle_missing_values(df, 0.5, 0.5)
    needed = ["fips", "calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt"]
    lost = [c for c in needed if c not in kept.columns]
    if lost:
        raise ValueError(f"handling missing values dropped columns the features need: {lost}")
    return features.data_prep(kept)
