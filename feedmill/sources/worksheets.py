"""A Spark data source for folders of XLSX workbooks, partitioned by worksheet.

Each task streams its worksheet, keeping only one batch of rows and the workbook's shared strings
in memory. Worksheets that are not requested are never decompressed.
"""

import json
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedmill.sources.binary import (
    CHUNK_BYTES,
    READ_ERRORS,
    open_workbook,
    estimate_row_bytes,
)
from feedmill.sources.locations import resolve_filesystem
from feedmill.sources.sheets import CORRUPT_FILE_MESSAGES
from feedmill.spec import Format

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target total file size when grouping small workbooks into one task.
TASK_BYTES = 2**20
# Partition planning does not open workbooks to count their tabs. When all tabs are requested,
# those from this index onwards share one task.
_SEPARATE_TABS = 4
_MAX_TABS = 2**16
_FILTER_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"
_CORRUPT_WORKBOOK_MESSAGE = CORRUPT_FILE_MESSAGES[Format.WORKBOOK]
_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)


def read_worksheets(
    spark: SparkSession, folder: str, tabs: Sequence[int] | None = None
) -> DataFrame:
    """Recursively read `.xlsx` files in `folder` as `(file_name, sheet_no, row_no, cells, fault)`.

    If `tabs` is given, only those worksheets are read. A filter on `sheet_no` has the same effect
    when `spark.sql.python.filterPushdown` is enabled. Row 0 is the header, and empty rows are
    skipped. If a worksheet is corrupt, its last row has a `fault` and no cells.
    """
    # Spark rejects a data source name already registered by another session on this thread.
    source_cls = type(f"worksheets_{id(spark)}", (WorksheetSource,), {})
    spark.dataSource.register(source_cls)
    options = {
        "tabs": json.dumps(tabs),
        "pushdown": spark.conf.get(_FILTER_PUSHDOWN_CONF),
    }
    return spark.read.load(folder, source_cls.name(), **options)


class WorksheetSource(DataSource):
    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        # Spark rejects a reader that implements `pushFilters` when filter pushdown is disabled.
        reader_cls = (
            _PushdownWorksheetReader
            if self.options.get("pushdown") == "true"
            else _WorksheetReader
        )
        return reader_cls(
            self.options["path"], json.loads(self.options.get("tabs", "null"))
        )


@dataclass
class _WorksheetPartition(InputPartition):
    file_names: list[str]
    tabs: range


class _WorksheetReader(DataSourceReader):
    def __init__(self, folder: str, tabs: Iterable[int] | None):
        self._folder = folder.rstrip("/")
        self._tabs = None if tabs is None else set(tabs)

    def partitions(self) -> list[_WorksheetPartition]:
        selected_tabs = (
            range(_SEPARATE_TABS) if self._tabs is None else sorted(self._tabs)
        )
        tab_ranges = [range(tab, tab + 1) for tab in selected_tabs if tab >= 0]
        if self._tabs is None:
            tab_ranges.append(range(_SEPARATE_TABS, _MAX_TABS))
        partitions = [
            _WorksheetPartition(names, tabs)
            for names in self._groups_of_files()
            for tabs in tab_ranges
        ]
        return partitions or [_WorksheetPartition([], range(0))]

    def read(self, partition: _WorksheetPartition) -> Iterator[pa.RecordBatch]:
        batch, batch_bytes = [], 0
        rows_by_file = (
            self._rows(name, partition.tabs) for name in partition.file_names
        )
        for row in chain.from_iterable(rows_by_file):
            batch.append(row)
            batch_bytes += estimate_row_bytes(row.get("cells", ()))
            if batch_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(batch, _SCHEMA)
                batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, _SCHEMA)

    def _groups_of_files(self) -> Iterable[list[str]]:
        filesystem, root = resolve_filesystem(self._folder)
        groups, total_bytes = {}, 0
        for file_info in filesystem.get_file_info(
            fs.FileSelector(root, True, recursive=True)
        ):
            if file_info.is_file and file_info.extension == "xlsx":
                groups.setdefault(total_bytes // TASK_BYTES, []).append(
                    file_info.path[len(root) + 1 :]
                )
                total_bytes += file_info.size
        return groups.values()

    def _rows(self, file_name: str, tabs: range) -> Iterator[dict]:
        filesystem, root = resolve_filesystem(self._folder)
        base_row = {"file_name": file_name, "sheet_no": tabs.start}
        with filesystem.open_input_file(f"{root}/{file_name}") as file:
            try:
                worksheets = open_workbook(file)
                for tab, worksheet in zip(tabs, worksheets[tabs.start :]):
                    base_row, row_numbers = base_row | {"sheet_no": tab}, count(1)
                    for is_header, cells in worksheet:
                        yield base_row | {
                            "row_no": 0 if is_header else next(row_numbers),
                            "cells": cells,
                        }
            except READ_ERRORS:
                yield base_row | {"fault": _CORRUPT_WORKBOOK_MESSAGE}


class _PushdownWorksheetReader(_WorksheetReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Prune tabs using `sheet_no` filters, and return all filters for Spark to reapply."""
        for condition in filters:
            if getattr(condition, "attribute", None) == ("sheet_no",) and (
                tabs := _get_tabs_from_filter(condition)
            ):
                self._tabs = tabs if self._tabs is None else self._tabs & tabs
        return filters


def _get_tabs_from_filter(condition: Filter) -> set[int] | None:
    match condition:
        case EqualTo(value=tab):
            return {tab}
        case In(value=tabs):
            return set(tabs) - {None}
        case LessThan(value=end) if end <= _SEPARATE_TABS:
            return set(range(end))
        case LessThanOrEqual(value=last) if last < _SEPARATE_TABS:
            return set(range(last + 1))
    return None
