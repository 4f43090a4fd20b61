"""Test helpers for measuring a job's I/O on stored tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tillbook.upkeep.stored import StoredTable


class IOStats:
    """Row counts of the Parquet files read and written, counting each file once."""

    read = written = 0


@contextmanager
def traffic_in(folder: Path) -> Iterator[IOStats]:
    io_stats = IOStats()
    input_files = set()
    original_read = StoredTable._read
    initial_files = set(folder.rglob("*.parquet"))

    def read_and_track(table: StoredTable, folders: list[str]):
        df = original_read(table, folders)
        input_files.update(
            Path(uri.removeprefix("file://"))
            for uri in df.inputFiles()
            if uri.endswith(".parquet")
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_read", read_and_track)
        yield io_stats
    io_stats.read = sum(
        pq.read_metadata(file).num_rows
        for file in input_files
        if file.is_relative_to(folder)
    )
    io_stats.written = sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - initial_files
    )
