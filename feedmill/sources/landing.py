"""Read a landing area on a file system or object store as a table of landed files."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import paths
from feedmill.functions.dates import to_utc
from feedmill.functions.sql import Sql, columns
from feedmill.operators.lookup import union_all
from feedmill.sinks.folders import FileSystem
from feedmill.sources.locations import resolve_filesystem
from feedmill.sources.tables import SCHEMAS, empty_table

UPLOAD_FOLDERS = "*/*/*/upload"
# Roughly one input split. Larger text files are better read by multiple tasks.
LARGE_FILE_BYTES = 2**27


def read_landing(
    spark: SparkSession,
    root: str,
    folder_glob: str = UPLOAD_FOLDERS,
    max_payload_bytes: int | None = None,
) -> DataFrame:
    """Read the files in folders matching `folder_glob` under `root`, with the `feed_files` schema.

    A glob is used because a recursive listing skips the dark folders, whose names start with an
    underscore. It may not match any folder yet. A re-uploaded file gets a new `file_id`.
    Files larger than `max_payload_bytes` have a `path` instead of a `payload`.
    """
    if FileSystem(spark, root).last_name(f"{root}/{folder_glob}") is None:
        return empty_table(spark, "feed_files")
    depth = folder_glob.count("/") + 1
    relative_path = f"substring_index(path, '/', -{depth + 1})"
    column_exprs = {
        "file_id": f"xxhash64({relative_path}, modificationTime, length)",
        "folder": f"concat(substring_index({relative_path}, '/', {depth}), '/')",
        "file_name": paths.file_name("path"),
        "landed_at": to_utc("modificationTime"),
        "payload": "content",
    }
    non_empty_df = spark.read.load(f"{root}/{folder_glob}", "binaryFile")
    dfs = [non_empty_df]
    if max_payload_bytes is not None:
        large_files_df = non_empty_df.filter(f"length > {max_payload_bytes}")
        in_place_df = large_files_df.selectExpr(
            "* EXCEPT (content)", "_metadata.file_path AS address"
        )
        dfs, column_exprs["path"] = [
            non_empty_df.filter(f"length <= {max_payload_bytes}"),
            in_place_df,
        ], "address"
    return union_all(
        [*dfs, _find_empty_files(non_empty_df, root, relative_path)]
    ).select(*columns(**column_exprs))


def fetch_payloads(listing: DataFrame, root: str) -> DataFrame:
    """Add a `payload` column with the current bytes of each `folder` and `file_name` under `root`.

    Tasks open these keys directly, without a directory listing. Missing objects get empty payloads.
    """

    def fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for file in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            path = f"{base_path}/{file['folder'][0]}{file['file_name'][0]}"
            payload = b""
            if ".." not in path.split("/") and filesystem.get_file_info(path).is_file:
                with filesystem.open_input_file(path) as stream:
                    payload = stream.read()
            yield file.append_column("payload", pa.array([payload]))

    metadata_df = listing.select("file_id", "folder", "file_name", "landed_at")
    return metadata_df.mapInArrow(fetch_batches, SCHEMAS["feed_files"])


def _find_empty_files(non_empty_df: DataFrame, root: str, join_key: Sql) -> DataFrame:
    """Find the zero-byte files, which Spark lists as inputs but returns no rows for."""
    spark = non_empty_df.sparkSession
    filesystem = FileSystem(non_empty_df.sparkSession, root)
    input_files = pa.table(
        {"path": pa.array(map(unquote, non_empty_df.inputFiles()), pa.string())}
    )
    listing_df = spark.createDataFrame(input_files).selectExpr(
        "path", f"{join_key} AS key"
    )
    empty_files = listing_df.join(
        non_empty_df.selectExpr(f"{join_key} AS key"), "key", "left_anti"
    ).toArrow()
    modified_millis = pa.array(
        map(filesystem.modified_millis, empty_files["path"].to_pylist()), pa.int64()
    )
    file_columns = columns(
        modificationTime="timestamp_millis(millis)", length="0L", content="X''"
    )
    return spark.createDataFrame(
        empty_files.append_column("millis", modified_millis)
    ).select("path", *file_columns)
