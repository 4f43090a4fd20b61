"""Sales aggregations over periods, hierarchy levels and breakdowns not covered by the main report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    explode,
    grouping_id,
    lit,
    row_number,
    when,
)

from tillbook.functions.labels import (
    HIERARCHY,
    SERIES_COLUMNS,
    SERIES_LABELS,
    SERIES_WEEK_COLUMNS,
)
from tillbook.functions.numbers import cast_decimals_to_double, safe_divide, total
from tillbook.operators.calendar import season_days
from tillbook.operators.changes import hierarchy_versions
from tillbook.operators.joins import (
    SMALL_TABLE_BYTES,
    join_as_of,
    broadcast_if_small,
    estimated_bytes,
    fits_broadcast,
)
from tillbook.operators.measures import (
    NET_SALES,
    SALES_AND_UNITS,
    Measure,
    combine,
    with_measures,
)
from tillbook.operators.periods import fill_year
from tillbook.operators.star import Star
from tillbook.sources.tables import REVISIONS

_SALES_AND_RETURNS = (
    Measure("sold_units", "if(amount IS NOT NULL AND units > 0, units, 0)"),
    Measure("gross_sales", "if(units > 0, amount, NULL)"),
    Measure(
        "returned_units", "if(amount IS NOT NULL AND units < 0, -bigint(units), 0)"
    ),
    Measure("refunds", "if(units < 0, -amount, NULL)"),
)


def aggregate_by_month(star: Star) -> DataFrame:
    """Return zero-filled monthly totals per series, with the number of days that had sales."""
    monthly = (
        star.totals(star.dated_sales(), [*SERIES_COLUMNS, "month", "sale_date"])
        .groupBy(*SERIES_COLUMNS, "month")
        .agg(
            F.sum("net_sales").alias("net_sales"),
            F.sum("sales_units").alias("sales_units"),
            count("*").cast("int").alias("selling_days"),
        )
    )
    return fill_year(monthly, SERIES_COLUMNS, "month", star.days)


def aggregate_by_season_week(star: Star) -> DataFrame:
    """Aggregate sales by the calendar's trading season and season week."""
    sales = star.typed_sales().join(
        broadcast_if_small(season_days(star.calendar)), "dateid"
    )
    return star.totals(sales, [*SERIES_LABELS, "season_start", "season_week"])


def rollup_by_hierarchy(star: Star) -> DataFrame:
    """Return weekly subtotals and exact product counts at each ``depth``, per channel and across channels.

    Each product has a single hierarchy path, so distinct product counts are additive up the hierarchy.
    They are also additive across channels if each product-week is counted in only one channel. Sales are
    therefore aggregated once, and only the small series-week aggregate is expanded into grouping sets.
    """
    sum_exprs = [total(measure.name).alias(measure.name) for measure in SALES_AND_UNITS]
    product_week_window = Window.partitionBy("productid", "year", "week").orderBy(
        "channel"
    )
    product_totals = star.totals(
        star.dated_sales(), ["productid", "channel", "year", "week"]
    )
    all_channels = col("all_channels")
    leaf_totals = (
        product_totals.repartition("productid")
        .withColumn(
            "counted_once",
            when(row_number().over(product_week_window) == 1, col("productid")),
        )
        .join(star.product_labels(), "productid", "left")
        .groupBy(*SERIES_WEEK_COLUMNS)
        .agg(
            *sum_exprs,
            count("productid").alias("products"),
            count("counted_once").alias("counted_once")
        )
        .withColumn("all_channels", explode(lit([False, True])))
        .withColumn("channel", when(~all_channels, col("channel")))
        .withColumn(
            "products",
            when(all_channels, col("counted_once")).otherwise(col("products")),
        )
    )
    common_keys = ["all_channels", "channel", "year", "week"]
    grouping_sets = [
        [*common_keys, *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    depth = len(HIERARCHY) - bit_count(grouping_id())
    return (
        leaf_totals.groupingSets(grouping_sets, *common_keys, *HIERARCHY)
        .agg(depth.alias("depth"), *sum_exprs, F.sum("products").alias("products"))
        .select(
            "depth",
            "all_channels",
            *SERIES_WEEK_COLUMNS,
            "net_sales",
            "sales_units",
            "products"
        )
    )


def aggregate_by_point_in_time_hierarchy(star: Star, revisions: DataFrame) -> DataFrame:
    """Aggregate weekly sales using each product's hierarchy as of the sale date."""
    versions = hierarchy_versions(star.products, revisions)
    sales = with_measures(star.with_store(star.dated_sales()), SALES_AND_UNITS)
    if not fits_broadcast(versions):
        revised_products = revisions.select(
            "productid", lit(True).alias("revised")
        ).distinct()
        if estimated_bytes(revised_products) <= SMALL_TABLE_BYTES:
            # Only revised products need daily grain. The rest can be pre-aggregated to weekly grain.
            sales = sales.join(broadcast(revised_products), "productid", "left")
            sales = sales.withColumn(
                "sale_date", when(col("revised"), col("sale_date"))
            )
        sales = combine(
            sales,
            ["productid", "channel", "sale_date", "year", "week"],
            SALES_AND_UNITS,
        )
    return combine(
        join_as_of(sales, versions, "productid", "sale_date"),
        SERIES_WEEK_COLUMNS,
        SALES_AND_UNITS,
    )


def compute_channel_shares(star: Star) -> DataFrame:
    """Compute each channel's share of its country's weekly net sales. Returns can push it outside [0, 1]."""
    country_week_window = Window.partitionBy("country", "year", "week")
    return (
        star.totals(
            star.dated_sales(), ["country", "channel", "year", "week"], [NET_SALES]
        )
        .withColumn("country_sales", F.sum("net_sales").over(country_week_window))
        .withColumn("sales_share", safe_divide(col("net_sales"), col("country_sales")))
    )


def aggregate_sales_and_returns(star: Star) -> DataFrame:
    """Aggregate weekly sales (positive units) and returns (negative units), ignoring rows with a null amount."""
    sold = col("sold_units")
    returned = col("returned_units")
    return (
        star.totals(star.dated_sales(), SERIES_WEEK_COLUMNS, _SALES_AND_RETURNS)
        .filter((sold > 0) | (returned > 0))
        .withColumns(
            {
                "return_rate": safe_divide(returned, sold),
                "average_price": safe_divide(col("gross_sales"), sold),
            }
        )
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series by calendar month, zero-filled."""
    return cast_decimals_to_double(
        aggregate_by_month(Star.from_folder(spark, data_dir))
    )


def season_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by 13-week trading season and season week instead of ISO week."""
    return cast_decimals_to_double(
        aggregate_by_season_week(Star.from_folder(spark, data_dir))
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly sales to every level of the product hierarchy, per channel and across channels."""
    return cast_decimals_to_double(
        rollup_by_hierarchy(Star.from_folder(spark, data_dir))
    )


def weekly_totals_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly totals by point-in-time hierarchy, so reclassification does not restate history."""
    star = Star.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        aggregate_by_point_in_time_hierarchy(star, REVISIONS.read(spark, data_dir))
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's share of a country's weekly net sales."""
    return cast_decimals_to_double(
        compute_channel_shares(Star.from_folder(spark, data_dir))
    )


def weekly_returns_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly sales and returns per series, with return rate and average price."""
    return cast_decimals_to_double(
        aggregate_sales_and_returns(Star.from_folder(spark, data_dir))
    )
