"""Shopper workflow: profile, outliers, encoding, exact splits, scaling and clustering of mall customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.missing import clean
from tabulon.operators import distributions, features, impute, kmeans, outliers, profile, relational, scaling, segments, split
from tabulon.operators.order_stats import column_quantiles
from tabulon.plans.housing import save_reports
from tabulon.session import fresh_shared_path, shared_path
from tabulon.sources.extract import input_digest
from tabulon.sources.tables import read_table

SEED = 123
MEASURES = ["age", "spending_score", "annual_income"]
SCALED = ["age", "annual_income", "spending_score"]
CLUSTER_FEATURES = ["annual_income", "spending_score", "age"]
KMEANS_SEED = 123


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def select_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.select_by_schema(shoppers(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.drop_incomplete_rows(shoppers(spark, data_dir))


def melt(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.melt(shoppers(spark, data_dir), MEASURES)


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, linearly interpolated quartiles of annual income."""
    df = shoppers(spark, data_dir)
    qs = (0.25, 0.5, 0.75)
    res = column_quantiles(df.select(clean(df, "annual_income").alias("annual_income")), ["annual_income"], qs)["annual_income"]
    return spark.createDataFrame([(q, res.get(q)) for q in qs], "q double, value double")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(shoppers(spark, data_dir))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_all(shoppers(spark, data_dir))


def summary_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_info(shoppers(spark, data_dir))


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_outlier_rows(shoppers(spark, data_dir), "annual_income")


def upper_outlier_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.upper_outlier_excess(shoppers(spark, data_dir), "annual_income", keep=["customer_id"])


def add_outlier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.add_outlier_columns(shoppers(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_summary(outliers.add_outlier_columns(shoppers(spark, data_dir)))


def shopper_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences, outlier counts and largest excess per numeric column, with the supporting report tables saved."""
    df = shoppers(spark, data_dir)
    folder = shared_path(spark, "reports", f"shopper-outliers-{input_digest(data_dir)}")
    fences = outliers.upper_fences(df, outliers.outlier_target_columns(df))
    with_excess = outliers.add_outlier_columns(df, fences=fences)
    save_reports(
        folder,
        {
            "summary_info": profile.summary_info(df),
            "income_outlier_rows": outliers.iqr_outlier_rows(df, "annual_income", fences=fences),
            "with_outlier_columns": with_excess,
            "outlier_summary": outliers.outlier_summary(with_excess),
        },
    )
    return outliers.outlier_report(df, fences=fences)


def binary_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.binary_flag(shoppers(spark, data_dir), "gender", "Female", "is_female")


def split_train_validate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_train_validate_test(shoppers(spark, data_dir), seed=SEED)


def minmax_scale_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = split.split_train_validate_test(shoppers(spark, data_dir), seed=SEED)
    return scaling.minmax_scale_splits(labelled, SCALED)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.minmax_scale(shoppers(spark, data_dir), SCALED)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.standard_scale(shoppers(spark, data_dir), SCALED)


def exploration_split(df: DataFrame) -> DataFrame:
    """The train split of ``df`` (seeded, exact size)."""
    return split.take_split(split.split_train_validate_test(df, seed=SEED), "train").drop("split")


def exploration_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration_split(shoppers(spark, data_dir))


def modeling_frame(df: DataFrame, scale: bool = True) -> DataFrame:
    """Gender encoded as ``is_female``, seeded exact split, measures min-max scaled on train."""
    encoded = features.binary_flag(df, "gender", "Female", "is_female")
    labelled = split.split_train_validate_test(encoded, seed=SEED)
    return scaling.minmax_scale_splits(labelled, SCALED) if scale else labelled


def modeling_splits(df: DataFrame, scale: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, validate, test) of :func:`modeling_frame`; ``scale=False`` gives the unscaled variant."""
    frame = modeling_frame(df, scale)
    return tuple(split.take_split(frame, s).drop("split") for s in ("train", "validate", "test"))


def modeling_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling_frame(shoppers(spark, data_dir), scale=True)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split shoppers with missing measures filled by the train split's medians; a report of the fills is saved."""
    labelled = split.split_train_validate_test(shoppers(spark, data_dir), seed=SEED)
    values = impute.fill_values(split.take_split(labelled, "train"), SCALED)
    save_reports(fresh_shared_path(spark, "shopper-fills"), {"fills": impute.fill_report(labelled, values)})
    return impute.fill_missing(labelled, values)


def shopper_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three segments learned from the train shoppers; every shopper is labelled by the saved model.

    The model, and its centres in the measures' own units, stay in the shared folder.
    """
    labelled = split.split_train_validate_test(shoppers(spark, data_dir), seed=SEED)
    model = segments.fit_segments(split.take_split(labelled, "train"), CLUSTER_FEATURES, 3, seed=KMEANS_SEED)
    folder = fresh_shared_path(spark, "shopper-segments")
    model.save(spark, f"{folder}/model")
    save_reports(folder, {"centres": model.centres_in_units(spark)})
    encoded = features.binary_flag(labelled, "gender", "Female", "is_female")
    return segments.SegmentModel.load(spark, f"{folder}/model").label(encoded).select("customer_id", "is_female", *SCALED, "split", "cluster")


def faceted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.faceted_histogram(shoppers(spark, data_dir), MEASURES)


def fit_raw_and_scaled(df: DataFrame, ks: list[int]) -> tuple[dict[int, kmeans.KMeansModel], kmeans.KMeansModel, scaling.FittedScaler]:
    """k-means on the raw features for every k in ``ks`` and k = 3 on min-max scaled features, in shared passes."""
    scaler = scaling.fit_minmax(df, CLUSTER_FEATURES)
    specs = [kmeans.FitSpec(k, k, CLUSTER_FEATURES) for k in ks]
    specs.append(
        kmeans.FitSpec(
            "scaled", 3, CLUSTER_FEATURES,
            offset=[scaler.offsets[c] for c in CLUSTER_FEATURES], scale=[scaler.scales[c] for c in CLUSTER_FEATURES],
        )
    )
    models = kmeans.fit_kmeans_specs(df, specs, seed=KMEANS_SEED)
    return {k: models[k] for k in ks}, models["scaled"], scaler


def _comparison(df: DataFrame, raw: kmeans.KMeansModel, scaled: kmeans.KMeansModel, scaler: scaling.FittedScaler) -> DataFrame:
    labelled = df.withColumn("cluster_raw", raw.cluster_expr(df))
    scaled_df = scaler.transform(labelled)
    return scaled_df.select("customer_id", "cluster_raw", scaled.cluster_expr(scaled_df).alias("cluster_scaled"))


def cluster_scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels from raw and from min-max scaled features, row by row; the cross-tab is saved."""
    df = shoppers(spark, data_dir)
    raw, scaled, scaler = fit_raw_and_scaled(df, [3])
    labels = _comparison(df, raw[3], scaled, scaler)
    folder = shared_path(spark, "reports", f"shopper-scaling-{input_digest(data_dir)}")
    save_reports(folder, {"crosstab": labels.groupBy("cluster_raw", "cluster_scaled").agg(F.count(F.lit(1)).alias("n"))})
    return labels


def shopper_kmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 labels on raw income, spending and age, with centres, elbow, multi-k labels and comparisons saved."""
    df = shoppers(spark, data_dir)
    models, scaled, scaler = fit_raw_and_scaled(df, list(range(2, 12)))
    model = models[3]
    labelled = df.select("customer_id", "gender", *CLUSTER_FEATURES, model.cluster_expr(df).alias("cluster"))
    folder = shared_path(spark, "reports", f"shopper-kmeans-{input_digest(data_dir)}")
    save_reports(
        folder,
        {
            "centroids": model.centres_frame(spark),
            "elbow": spark.createDataFrame(kmeans.elbow(models), "k int, inertia double"),
            "multi_k_labels": kmeans.multi_k_labels(df, {k: models[k] for k in range(2, 6)}, ["customer_id"]),
            "scaling_comparison": _comparison(df, model, scaled, scaler)
            .groupBy("cluster_raw", "cluster_scaled")
            .agg(F.count(F.lit(1)).alias("n")),
            "cluster_gender": labelled.groupBy("cluster", "gender").agg(F.count(F.lit(1)).alias("n")),
        },
    )
    return labelled
