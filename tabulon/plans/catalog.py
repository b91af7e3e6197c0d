"""Every job of the library by name, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans import flowers, homes, housing, shoppers, transactions

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = {
    housing: [
        "acquire_latest_enriched", "cached_source", "csv_sink", "join_aggregated_facts", "join_lookups",
        "histogram", "boxplot_stats", "scatter_density", "sort_rows", "head", "head_transposed", "cut_bins",
        "derive_sum", "cast_to_int", "single_unit_filter", "housing_cleaning_report", "table_shape",
        "column_info", "missing_per_column", "missing_per_row", "value_counts", "drop_sparse_columns",
        "drop_sparse_rows", "handle_missing_values", "select_columns", "drop_columns", "filter_in_list",
        "filter_null_tolerant", "attach_columns", "group_mean", "approx_unique_counts", "pearson_test",
        "county_pearson", "zip_logerror_ttest", "county_logerror_anova", "logerror_age_partial_correlation", "data_prep",
        "extract_exclusions", "zip_logerror_boxplot", "binned_value_counts", "housing_cluster_logerror",
    ],
    homes: ["housing_exploration_data", "housing_modeling_data", "logerror_regression", "housing_exploration_report", "neighbour_logerror"],
    transactions: [
        "filter_required_cutoff", "group_max", "dedup_by_key", "global_mean", "approx_quantiles",
        "log_histogram", "kde_curve",
    ],
    shoppers: [
        "select_by_schema", "drop_incomplete_rows", "melt", "quantiles", "describe_numeric", "describe_all",
        "summary_info", "iqr_outlier_rows", "upper_outlier_excess", "add_outlier_columns", "outlier_summary",
        "shopper_outlier_report", "binary_flag", "split_train_validate_test", "minmax_scale_splits",
        "minmax_scale", "standard_scale", "exploration_data", "modeling_data", "faceted_histogram",
        "cluster_scaling_comparison", "shopper_kmeans_report", "impute_missing", "shopper_segmentation",
    ],
    flowers: [
        "rename_columns", "kmeans_fit", "kmeans_assign", "kmeans_centroids", "cluster_profile",
        "kmeans_elbow", "kmeans_multi_k_labels", "cluster_category_crosstab", "kmeans_lloyd_from_centres",
        "flower_kmeans_report", "flower_facet_density", "kmeans_silhouette",
    ],
}

JOBS: dict[str, Job] = {name: getattr(module, name) for module, names in _MODULES.items() for name in names}
