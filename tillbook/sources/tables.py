"""Input table definitions and their Parquet and CSV readers.

CSV values remain strings until a job parses them as numbers, so ids keep their leading zeros
and unparseable values can be reported in their raw form.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.csv_files import read_csv_columns

SALE_CONTENT = ("netsales", "salesunits", "storeid", "dateid", "productid")
SALE_COLUMNS = ("saleid", *SALE_CONTENT)


class Table(NamedTuple):
    """An input table's name and column types."""

    name: str
    columns: dict[str, str]
    optional_in_csv: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, which may be a Parquet file or a folder of them."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_csv(
        self,
        spark: SparkSession,
        path: str,
        multiline: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """Read the table's string columns from a CSV file or a folder of them."""
        return read_csv_columns(
            spark, path, self.text_columns, self.optional_in_csv, multiline, strict
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


SALES = Table(
    "pos_sales", {**_string_columns(*SALE_COLUMNS), "received_at": "timestamp_ntz"}
)
CALENDAR = Table(
    "calendar_days",
    _string_columns(
        "datekey", "datecalendarday", "datecalendaryear", "weeknumberofseason"
    ),
    ("month",),
)
PRODUCTS = Table(
    "product_master", _string_columns("productid", "division", "gender", "category")
)
STORES = Table("store_master", _string_columns("storeid", "channel", "country"))
SALES_FILES = Table(
    "sales_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
)
AMENDMENTS = Table(
    "sale_amendments",
    {
        "amendment_id": "bigint",
        **_string_columns(*SALE_COLUMNS),
        "voided": "boolean",
        "issued_at": "timestamp_ntz",
    },
)
REVISIONS = Table(
    "product_revisions",
    {"revision_id": "bigint", **PRODUCTS.columns, "valid_from": "date"},
)
