"""Read landed files directly from their `path` when they are too large for a `payload` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions.sql import columns, is_in, literal
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.rowsets import split
from feedmill.sinks.folders import StagingArea
from feedmill.sources import sheets, text
from feedmill.sources.locations import Location, collect_paths
from feedmill.sources.splits import is_splittable_encoding, split_records
from feedmill.spec import Format, Layout, index_sheets


def read_rows_in_place(
    files: DataFrame,
    layouts: Sequence[Layout],
    stage: StagingArea,
    location: Location | None = None,
) -> DataFrame:
    """Read rows like `sheets.read_rows`, also accepting files with a `path` instead of a `payload`.

    Text files are read in parallel (see `splits`), from `location` if it contains all of them.
    Other formats, and text in non-splittable encodings such as UTF-16, are read whole by one task.
    """
    in_place_df, payload_df = split(files, "path IS NOT NULL")
    listing_df = stage(in_place_df.drop("payload"))
    indexed_sheets = index_sheets(layouts)
    feed_files_df = sheets.with_feed(listing_df, indexed_sheets).select(
        "*", "feed.format"
    )
    has_reader = sheets.expects_any_sheet(
        indexed for indexed in indexed_sheets if indexed.sheet.reader
    )
    splittable_df = feed_files_df.filter(
        f"{_is_splittable(feed_files_df)} AND NOT {has_reader}"
    )
    unsplittable_df = listing_df.join(
        splittable_df.select("file_id"), "file_id", "left_anti"
    )
    if paths := collect_paths(unsplittable_df):
        binary_df = files.sparkSession.read.load(paths, "binaryFile")
        fetched_df = binary_df.selectExpr(
            "_metadata.file_path AS path", "content AS payload"
        )
        payload_df = payload_df.unionByName(unsplittable_df.join(fetched_df, "path"))
    rows_df = sheets.read_rows(payload_df, layouts)
    if splittable_df.isEmpty():
        return rows_df
    return union_all(
        [
            rows_df,
            _read_split_rows(
                splittable_df, location or collect_paths(splittable_df), stage
            ),
        ]
    )


def _is_splittable(files: DataFrame) -> str:
    is_text = is_in("format", sheets.TEXT_FORMATS)
    if "encodings" not in files.columns:
        return is_text
    encodings = (
        files.selectExpr("explode(array_compact(encodings))").distinct().collect()
    )
    unsplittable = [name for (name,) in encodings if not is_splittable_encoding(name)]
    return f"{is_text} AND NOT exists({text.ENCODINGS}, name -> {is_in('name', unsplittable)})"


def _read_split_rows(
    files: DataFrame, location: Location, stage: StagingArea
) -> DataFrame:
    files = text.with_dialect(files)
    quote_expr = f"IF(format = {literal(Format.DELIMITED)}, quote, NULL) AS quote"
    counts_df, records_df = split_records(
        files.selectExpr("* EXCEPT (quote)", quote_expr), location, stage
    )
    rows_df = records_df.selectExpr("file_id", "row_no", "array(record) AS row")
    first_rows_df = stage(
        rows_df.filter("row_no = 0").selectExpr("file_id", "row AS head")
    )
    sizes_df = counts_df.selectExpr("file_id", "array(record_count) AS sizes")
    metadata_df = files.join(sizes_df, "file_id", "left").join(
        first_rows_df, "file_id", "left"
    )
    placeholder_columns = columns(asked="int(NULL)", payload="binary(NULL)")
    sheets_df = stage(
        sheets.explode_sheets(
            metadata_df.select("*", *placeholder_columns), sheets.TEXT_FORMATS
        )
    )
    headers_df = metadata_df.selectExpr("file_id", "0L AS row_no", "head AS row")
    all_rows_df = join_lookup(
        headers_df.union(rows_df.filter("row_no > 0")), sheets_df, ["file_id"], "inner"
    )
    return sheets.with_cells(all_rows_df, sheets.TEXT_FORMATS)
