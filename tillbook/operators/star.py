"""The star schema used by nearly every job: the sales fact table and its three dimensions."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from tillbook.functions.labels import HIERARCHY, STORE_LABELS, LabelStyle, clean_label
from tillbook.functions.numbers import parse_amount, parse_integer
from tillbook.operators.calendar import sale_days
from tillbook.operators.joins import broadcast_if_small, lookup_for_totals
from tillbook.operators.measures import SALES_AND_UNITS, Measure, combine, summarize
from tillbook.sources.tables import CALENDAR, PRODUCTS, SALES, STORES


def with_amount_and_units(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Add parsed ``amount`` and ``units`` columns, each null if its source is missing or malformed.

    With ``strict``, such a value fails the job instead.
    """
    amount = parse_amount(col("netsales"))
    units = parse_integer(col("salesunits"))
    if strict:
        amount = _require_non_null(amount, "netsales")
        units = _require_non_null(units, "salesunits")
    return sales.withColumns({"amount": amount, "units": units})


def format_labels(
    df: DataFrame, label_cols: Sequence[str], style: LabelStyle = clean_label
) -> DataFrame:
    """Apply a label style, such as clean or raw, to the given columns."""
    return df.withColumns({name: style(col(name)) for name in label_cols})


@dataclass(frozen=True)
class Star:
    """The four raw input tables, with their columns still unparsed strings.

    Each dimension must have one row per key. Join keys are compared as exact strings, and unmatched
    sales are included in every total with null labels. With ``strict``, an unparseable measure or
    an invalid calendar date fails the job.
    """

    sales: DataFrame
    calendar: DataFrame
    products: DataFrame
    stores: DataFrame
    strict: bool = False

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, strict: bool = False
    ) -> "Star":
        """Read the Parquet tables in a data directory."""
        tables = (
            table.read(spark, data_dir) for table in (SALES, CALENDAR, PRODUCTS, STORES)
        )
        return cls(*tables, strict=strict)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        calendar_path: str,
        product_path: str,
        sales_path: str,
        store_path: str,
        *,
        strict: bool = False,
        multiline: bool = False,
    ) -> "Star":
        """Read four CSV files or directories. With ``strict``, a row with the wrong field count also fails the job."""
        inputs = (
            (SALES, sales_path),
            (CALENDAR, calendar_path),
            (PRODUCTS, product_path),
            (STORES, store_path),
        )
        # Each read triggers a small, independent job for its headers, so run them concurrently.
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(table.read_csv, spark, path, multiline, strict)
                for table, path in inputs
            ]
        return cls(*(future.result() for future in futures), strict=strict)

    @property
    def spark(self) -> SparkSession:
        return self.sales.sparkSession

    @cached_property
    def days(self) -> DataFrame:
        """The date dimension: ``sale_date``, ``year``, ``month``, ``week`` and ``week_start`` by ``dateid``."""
        return sale_days(self.calendar, self.strict)

    def product_labels(self, style: LabelStyle = clean_label) -> DataFrame:
        """Return division, gender and category by ``productid``."""
        return format_labels(
            self.products.select("productid", *HIERARCHY), HIERARCHY, style
        )

    def store_labels(self, style: LabelStyle = clean_label) -> DataFrame:
        """Return channel and country by ``storeid``."""
        return format_labels(
            self.stores.select("storeid", *STORE_LABELS), STORE_LABELS, style
        )

    def typed_sales(self) -> DataFrame:
        """Return all sales with parsed ``amount`` and ``units`` columns."""
        return with_amount_and_units(self.sales, self.strict)

    def all_sales(self) -> DataFrame:
        """Return all typed sales with their date columns, which are null for undated sales."""
        return self.with_day(self.typed_sales())

    def dated_sales(self) -> DataFrame:
        """Return only the typed sales that have a date, with their date columns."""
        return self.with_day(self.typed_sales(), "inner")

    def with_day(self, sales: DataFrame, how: str = "left") -> DataFrame:
        """Join sales to the date dimension on ``dateid``."""
        return sales.join(broadcast_if_small(self.days), "dateid", how)

    def with_store(
        self, sales: DataFrame, how: str = "left", style: LabelStyle = clean_label
    ) -> DataFrame:
        """Join sales to the store dimension to add channel and country."""
        return sales.join(broadcast_if_small(self.store_labels(style)), "storeid", how)

    def totals(
        self,
        sales: DataFrame,
        keys: Sequence[str],
        measures: Sequence[Measure] = SALES_AND_UNITS,
        style: LabelStyle = clean_label,
    ) -> DataFrame:
        """Aggregate ``sales`` in one pass, grouping by any mix of sales columns and product or store labels."""
        if any(key in STORE_LABELS for key in keys):
            sales = self.with_store(sales, style=style)
        if not any(key in HIERARCHY for key in keys):
            return summarize(sales, keys, measures)
        non_product_keys = [key for key in keys if key not in HIERARCHY]
        partial_totals = lookup_for_totals(
            sales, self.product_labels(style), "productid", non_product_keys, measures
        )
        return combine(partial_totals, keys, measures)


def _require_non_null(value: Column, source_col: str) -> Column:
    message = format_string(
        f"unreadable {source_col} '%s' in sale %s", source_col, "saleid"
    )
    return coalesce(value, raise_error(message))
