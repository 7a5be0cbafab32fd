"""Path and file system helpers for readers that open files in place rather than from a payload."""

import sys
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from feedmill.sinks.folders import escape_glob

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An input path for `spark.read`: a directory, a glob pattern, or a list of these.
Location = str | list[str]


def collect_paths(files: DataFrame) -> list[str]:
    """Collect `path` values (in `_metadata.file_path` format) as glob-escaped paths. They are sent
    to the driver, so use this for a few large files; for many small files, pass their directory.
    """
    return [
        escape_glob(unquote(path))
        for (path,) in files.select("path").dropna().collect()
    ]


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or `file:`, `hdfs:`, `s3:` or `gs:` URI to (filesystem, path)."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + path.removeprefix("s3a") if scheme == "s3a" else path
    )
