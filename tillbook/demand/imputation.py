"""Imputation of product divisions from sales features, using a Gaussian naive Bayes classifier.

Products are assigned to folds by a hash of their id, and each fold is predicted by a model trained on
the other folds. A product's own label therefore never leaks into its prediction, and accuracy on
labelled products is a cross-validated estimate of imputation quality.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.measures import SALE_ROWS, Measure, summarize
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table

# Log features are fixed-point integers (scaled by 1000), so sums are exact and the model is reproducible.
_FEATURES = (
    Measure("log_price", "bigint(1000 * ln(double(amount) / units))"),
    Measure("log_units", "bigint(1000 * ln(units))"),
)
# Variance smoothing: added to every variance to avoid a degenerate Gaussian for single-product divisions.
_MIN_VARIANCE = 100**2


def build_product_features(star: Star) -> DataFrame:
    """Return each product's row count, mean features and division, from sales with positive amount and units."""
    positive_sales = star.typed_sales().filter(
        "productid IS NOT NULL AND amount > 0 AND units > 0"
    )
    divisions = star.product_labels().select(
        "productid", col("division").alias("listed_division")
    )
    return (
        summarize(positive_sales, ["productid"], [SALE_ROWS, *_FEATURES])
        .withColumns(
            {
                feature.name: expr(f"{feature.name} DIV sale_rows")
                for feature in _FEATURES
            }
        )
        .join(divisions, "productid", "left")
    )


def predict_divisions(star: Star, num_folds: int = 10) -> DataFrame:
    """Return the listed division and out-of-fold prediction for each product with sales."""
    products = save_table(
        build_product_features(star).withColumn(
            "fold", pmod(xxhash64("productid"), num_folds)
        )
    )

    def log_posterior(division: Column) -> Column:
        score = log(division["products"])
        for name in (feature.name for feature in _FEATURES):
            deviation = col(name) - division[name]["mean"]
            variance = division[name]["variance"]
            score -= (log(variance) + deviation * deviation / variance) / 2
        return struct(
            score.alias("score"), division["listed_division"].alias("division")
        )

    predicted = array_max(transform("divisions", log_posterior))["division"]
    return products.join(
        broadcast_if_small(save_table(_fit_fold_models(products, num_folds))),
        "fold",
        "left",
    ).select(
        "productid",
        "sale_rows",
        "listed_division",
        predicted.alias("predicted_division"),
    )


def _fit_fold_models(products: DataFrame, num_folds: int) -> DataFrame:
    """For each fold, compute every division's product count and feature moments from the other folds."""

    def compute_moments(name: str) -> Column:
        value = col(name).cast("decimal(9,0)")
        mean, mean_square = (
            F.sum(power).cast("double") / count("*") for power in (value, value * value)
        )
        return struct(
            mean.alias("mean"),
            (mean_square - mean * mean + _MIN_VARIANCE).alias("variance"),
        ).alias(name)

    other_folds = array_remove(
        sequence(lit(0).cast("bigint"), lit(num_folds - 1)), col("fold")
    )
    division_stats = (
        products.filter("listed_division IS NOT NULL")
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "listed_division")
        .agg(
            count("*").alias("products"),
            *(compute_moments(feature.name) for feature in _FEATURES),
        )
    )
    return division_stats.groupBy("fold").agg(
        collect_list(struct(*division_stats.columns[1:])).alias("divisions")
    )


def division_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the division of every product with sales, to suggest one where the report shows UNKNOWN."""
    return predict_divisions(Star.from_folder(spark, data_dir))
