"""Read CSV inputs as untrimmed strings, matching columns by header name regardless of case or order.

An initial job reads the header of each file. All files are then scanned together by position, and
each row's fields are mapped to columns using the header of its source file.
"""

import csv
from collections.abc import Iterable, Iterator, Sequence

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    trim,
    when,
)

from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.scratch import save_table, clone_session

_OPTIONS = {
    "header": True,
    "escape": '"',
    # Use a null sentinel that never occurs in text, so an unquoted empty field is null and a quoted one is empty.
    "nullValue": chr(0xFFFF),
    "columnNameOfCorruptRecord": "as_written",
}
# Setting the file open cost to the maximum partition size gives each file its own task.
_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
# Below this size, scanning the whole file is cheaper than scheduling a dedicated task.
SMALL_FILE_BYTES = 1024 * 1024
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"?'


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    optional: Sequence[str] = (),
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read ``columns`` and any ``optional`` columns present from a file or folder. Pass names in lower case.

    Files in a folder may have different headers. ``multiline`` allows line breaks inside quoted
    fields, but makes files unsplittable. A *ragged* line, with more or fewer fields than its
    header, is parsed permissively; with ``strict`` it fails the job. ``ragged_csv_lines`` lists
    such lines.
    """
    lines = _read_csv_lines(
        spark, path, columns, optional, multiline, count_fields=strict
    )
    if strict:
        error_message = format_string(
            "a line of %s has %d fields instead of %d",
            "file",
            "fields",
            "header_fields",
        )
        lines = lines.filter(
            assert_true(col("fields") == col("header_fields"), error_message).isNull()
        )
    return lines.drop("file", "fields", "header_fields")


def ragged_csv_lines(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Return the source file, actual and expected field counts, and parsed values of each ragged line."""
    lines = _read_csv_lines(spark, path, columns, (), multiline, count_fields=True)
    ragged = lines.filter(col("fields") != col("header_fields"))
    return ragged.select(
        "file", "fields", "header_fields", to_json(struct(*columns)).alias("read_as")
    )


def _read_csv_lines(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    optional: Sequence[str],
    multiline: bool,
    count_fields: bool,
) -> DataFrame:
    names = [*columns, *optional]
    file_layouts = _file_layouts(spark, path, names)
    layout_counts = file_layouts.mapValues(lambda file: (1, file)).reduceByKeyLocally(
        lambda a, b: (a[0] + b[0], a[1])
    )
    for (_, *positions), (_, file) in layout_counts.items():
        if missing := [
            name for name, position in zip(columns, positions) if position is None
        ]:
            raise MissingColumnsError(
                f"{file} lacks the column(s) {', '.join(missing)}"
            )
    if not layout_counts:
        raise MissingColumnsError(
            f"{path} has no header, so it lacks the column(s) {', '.join(columns)}"
        )

    default_layout = max(layout_counts, key=layout_counts.get)
    max_width = max(width for width, *_ in layout_counts)
    default_names = dict(zip(default_layout[1:], names))
    fields = [
        default_names.get(position, f"field_{position}")
        for position in range(max_width)
    ]
    # The parser only detects a field count mismatch when column pruning is disabled.
    reader = spark.read.options(
        **_OPTIONS, multiLine=multiline, columnPruning=not (count_fields or multiline)
    )
    lines = reader.schema(
        ", ".join(f"{name} string" for name in (*fields, "as_written"))
    ).csv(path)
    lines, layout = lines.withColumn("file", col("_metadata.file_path")), lit(
        list(default_layout)
    ).cast("array<int>")
    if len(layout_counts) > 1:
        overrides = spark.createDataFrame(
            file_layouts.filter(lambda pair: pair[0] != default_layout),
            "layout array<int>, file string",
        )
        lines, layout = lines.join(
            broadcast_if_small(save_table(overrides)), "file", "left"
        ), coalesce("layout", layout)

    def resolve_column(index: int, positions: set[int]) -> Column:
        return coalesce(
            *(
                when(layout[index] == position, col(fields[position]))
                for position in sorted(positions)
            )
        )

    column_positions = [
        (index, name, {file_layout[index] for file_layout in layout_counts} - {None})
        for index, name in enumerate(names, 1)
    ]
    delimiter_count = regexp_count(
        regexp_replace("as_written", _QUOTED_FIELD, ""), lit(",")
    )
    return lines.select(
        *(
            resolve_column(index, positions).alias(name)
            for index, name, positions in column_positions
            if positions
        ),
        "file",
        when(isnull("as_written"), max_width)
        .otherwise(delimiter_count + 1)
        .alias("fields"),
        layout[0].alias("header_fields"),
    )


def _file_layouts(spark: SparkSession, path: str, names: Sequence[str]) -> RDD:
    """Return a ``((field_count, *column_positions), file)`` pair for each file that has a header."""

    def parse_headers(lines: Iterable[Row]) -> Iterator[tuple]:
        for file, line, block_start in lines:
            if block_start == 0:
                header = next(csv.reader([line.lower()]))
                if duplicates := [name for name in names if header.count(name) > 1]:
                    raise ValueError(
                        f"{file} has more than one column named {', '.join(duplicates)}"
                    )
                yield (
                    len(header),
                    *(header.index(name) if name in header else None for name in names),
                ), file

    def read_nonblank_lines(session: SparkSession) -> DataFrame:
        return (
            session.read.text(path)
            .filter(trim("value") != "")
            .select("value", "_metadata.*")
        )

    is_small = col("file_size") < SMALL_FILE_BYTES
    large_file_headers = _first_row_of_each_task(
        read_nonblank_lines(clone_session(spark, _FILE_PER_TASK)).filter(~is_small)
    )
    first_line = min_by("value", "order").alias("value")
    numbered_lines = (
        read_nonblank_lines(spark)
        .filter(is_small)
        .withColumn("order", monotonically_increasing_id())
    )
    small_file_headers = numbered_lines.groupBy("file_path", "file_block_start").agg(
        first_line
    )
    columns = "file_path", "value", "file_block_start"
    return (
        large_file_headers.select(*columns)
        .rdd.union(small_file_headers.select(*columns).rdd)
        .mapPartitions(parse_headers)
    )


def _first_row_of_each_task(df: DataFrame) -> DataFrame:
    """Stop each task's scan after one row.

    Spark plans ``limit`` as a ``LocalLimit`` under a ``GlobalLimit``, and has no API for the local limit
    alone. Returning early from Python does not help, since the JVM keeps sending rows.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = spark.sparkContext._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)
