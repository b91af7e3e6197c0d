"""What drives the estimate's log error: homes ready for modelling, exploration tests and a regression.

All jobs start from the prepared single-unit homes without missing values, split into train, validate and test rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.missing import clean
from tabulon.operators import aggregates, distributions, neighbours, regression, relational, scaling, split, stats
from tabulon.plans.housing import data_prep, save_reports, single_unit_filter
from tabulon.session import fresh_shared_path
from tabulon.sources.extract import materialised

SEED = 123
MEASURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "taxvaluedollarcnt"]
COUNTIES = "county_code_bin"


def split_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared homes without missing values, labelled with their split."""
    homes = materialised(relational.drop_incomplete_rows(data_prep(spark, data_dir)), "homes")
    return split.split_train_validate_test(homes, seed=SEED)


def housing_exploration_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train homes, for exploration."""
    return split.take_split(split_homes(spark, data_dir), "train").drop("split")


def housing_modeling_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes of all splits, with room counts, areas and tax value min-max scaled by the train rows."""
    return scaling.minmax_scale_splits(split_homes(spark, data_dir), MEASURES)


def logerror_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares prediction of every home's logerror, learned from the train homes.

    The coefficients, and the errors per split beside those of predicting the train mean, are saved as report tables.
    """
    homes = split_homes(spark, data_dir)
    counties = [c for c in homes.columns if c.startswith(f"{COUNTIES}_")]
    homes = materialised(homes.select("parcelid", "split", "logerror", *MEASURES, *counties), "regression-homes")
    train = split.take_split(homes, "train")
    model = regression.fit_least_squares(train, "logerror", [*MEASURES, *counties])
    out = homes.select("parcelid", "split", "logerror", model.predict_expr(homes).alias("prediction"))
    mean = aggregates.global_mean(train, "logerror").first()[0]
    save_reports(
        fresh_shared_path(spark, "logerror-regression"),
        {"coefficients": model.coefficients_frame(spark), "errors": regression.error_report(out, "logerror", "prediction", mean)},
    )
    return out


def housing_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five questions on what drives logerror, each answered by significance tests on the train homes.

    1 and 2: does it differ between counties, between zip codes? 3 and 4: within each county, does it go with finished area, with lot
    size? 5: does it go with the year built, finished area being equal? Box plots and means behind the answers are saved as report tables.
    """
    homes = housing_exploration_data(spark, data_dir)
    homes = homes.select("logerror", COUNTIES, "home_sizes", F.col("regionidzip").cast("long").alias("regionidzip"), "yearbuilt", *MEASURES[2:4])
    homes = materialised(homes, "exploration-homes")

    def answer(question: int, county: Column, tested: DataFrame, statistic: str) -> DataFrame:
        return tested.select(F.lit(question).alias("question"), county.alias("county"), "n", F.col(statistic).alias("statistic"), "p", "reject_null")

    everywhere = F.lit("all")
    answers = [answer(i, everywhere, stats.one_way_anova(homes, "logerror", c), "f") for i, c in ((1, COUNTIES), (2, "regionidzip"))]
    answers += [answer(i, F.col(COUNTIES), stats.pearson_test(homes, c, "logerror", by=[COUNTIES]), "r") for i, c in ((3, MEASURES[2]), (4, MEASURES[3]))]
    answers.append(answer(5, everywhere, stats.partial_correlation(homes, "logerror", "yearbuilt", MEASURES[2]), "partial_r"))
    zips = stats.group_ttest(homes, "logerror", "regionidzip", "regionidzip")
    overall = aggregates.global_mean(homes, "logerror").first()[0]
    save_reports(
        fresh_shared_path(spark, "housing-exploration"),
        {
            "county_boxplot": distributions.boxplot_stats(homes, "logerror", COUNTIES),
            "zip_boxplot": distributions.boxplot_stats(homes, "logerror", "regionidzip", slack=1e-9),
            "county_size_means": homes.groupBy(COUNTIES, "home_sizes").agg(F.count("logerror").alias("n"), F.avg("logerror").alias("mean_logerror")),
            "zip_means": zips.select("regionidzip", "n", "mean", F.lit(overall).cast("double").alias("overall_mean")),
            "zip_outliers": zips.where("direction is not null"),
        },
    )
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return out


def neighbour_logerror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each single-unit home's logerror beside the mean of its five nearest homes that have one.

    Whether errors cluster in space is tested by the correlation of the two, which is saved as a report table.
    """
    homes = single_unit_filter(spark, data_dir)
    # A degree of longitude is 0.83 as long as one of latitude here; whole factors keep distances exact.
    places = homes.select(F.col("parcelid").alias("key"), (F.col("longitude") * 83).alias("x"), (F.col("latitude") * 100).alias("y"), clean(homes, "logerror").alias("value"))
    means = neighbours.nearest_means(places).select(F.col("key").alias("parcelid"), F.col("mean").alias("neighbour_logerror"))
    out = materialised(homes.select("parcelid", "logerror").join(means, "parcelid"), "neighbour-logerror")
    save_reports(fresh_shared_path(spark, "neighbour-correlation"), {"correlation": stats.pearson_test(out, "logerror", "neighbour_logerror")})
    return out
