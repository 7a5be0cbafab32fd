"""Read XML in place with Spark's built-in data source, using a schema derived from a sheet's paths.

No Python worker is needed, and elements that no field references are skipped during parsing. The
output matches the strict reader (`binary.unpack_files`), except that:

* names are case-insensitive unless `spark.sql.caseSensitive` is enabled;
* a file that uses entities it declares itself is rejected;
* an element with children returns only its direct text, not that of its descendants;
* content after the root element is ignored;
* the outermost matched element may be at any depth.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import cells
from feedmill.functions.sql import Sql, array, columns, is_in, literal, name
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.sinks.folders import StagingArea
from feedmill.sources.locations import Location
from feedmill.sources.sheets import CORRUPT_FILE_MESSAGES, get_xml_cells
from feedmill.spec import Format, IndexedSheet

_XML_READ_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}
_DECLARED_ENCODING = r"""^<\?xml.*encoding\s*=\s*["']([\w.-]+)"""

# Maps each child element or attribute to be read to its own subtree.
Tree = dict[str, "Tree"]
# File paths grouped by encoding, excluding UTF-8. The None key holds undecodable files.
Encodings = dict[str | None, list[str]]


def read_xml_records(
    files: DataFrame,
    location: Location,
    indexed_sheet: IndexedSheet,
    stage: StagingArea,
    streamed: bool = False,
) -> DataFrame:
    """Read the records of `files` (`file_id`, `path`) as `(file_id, row_no, values, fault)`.

    `values` is compatible with `get_cell_source(indexed_sheet)`. A file with a corrupt record is
    rejected and produces a single row with `fault` set. By default a file is matched from its root,
    so the cells of all its records must fit in one row. If `streamed`, only the outermost element
    that a field needs is held in memory at a time, and the path above it is not validated.
    """
    steps = indexed_sheet.sheet.path.split(".")
    cell_specs = [
        (*_resolve_cell_path(path, joiner, steps), joiner)
        for path, joiner in get_xml_cells(indexed_sheet)
    ]
    row_tag_depth = min(depth for depth, _, _ in cell_specs) if streamed else 0
    relative_paths = (
        steps[row_tag_depth + 1 : depth + 1] + rest for depth, rest, _ in cell_specs
    )
    tree = _build_path_tree([steps[row_tag_depth + 1 :], *relative_paths])
    encodings = _detect_other_encodings(files.sparkSession, location)
    parsed_df = _read_elements(
        files.sparkSession, location, encodings, steps[row_tag_depth], tree
    )
    elements_df = parsed_df.withColumnRenamed("top", f"step_{row_tag_depth}")
    for depth in range(row_tag_depth + 1, len(steps)):
        explode_expr = f"posexplode_outer(step_{depth - 1}.{name(steps[depth])}) AS (found, step_{depth})"
        elements_df = elements_df.selectExpr("* EXCEPT (found)", explode_expr)
    values = array(
        _cell_expr(f"step_{depth}", rest, joiner) for depth, rest, joiner in cell_specs
    )
    record_columns = columns(values=values, seq="monotonically_increasing_id()")
    filtered_df = elements_df.filter("found IS NOT NULL OR is_corrupt")
    records_df = stage(filtered_df.select("path", "is_corrupt", *record_columns))

    summary_df = records_df.groupBy("path").agg(
        *columns(first="min(seq)", is_bad="bool_or(is_corrupt)")
    )
    file_status_df = stage(
        files.select("file_id", "path").join(summary_df, "path", "left")
    )
    valid_df = join_lookup(
        records_df, file_status_df.filter("NOT is_bad"), ["path"], "inner"
    )
    rejected_df = file_status_df.filter(
        f"is_bad OR path IS NULL OR {is_in('path', encodings.get(None, ()))}"
    )
    return union_all(
        [
            valid_df.selectExpr("file_id", "seq - first + 1 AS row_no", "values"),
            rejected_df.select(
                "file_id", *columns(fault=literal(CORRUPT_FILE_MESSAGES[Format.XML]))
            ),
        ]
    )


def _resolve_cell_path(
    path: str, joiner: str | None, steps: list[str]
) -> tuple[int, list[str]]:
    """Return the index in `steps` where a cell path starts, and the relative path from there."""
    if joiner is None or path.endswith("#"):
        raise ValueError(f"{path}: positions and subtrees need the strict reader")
    first, *rest = path.split(".")
    return (
        (steps.index(first[1:]), rest)
        if first[0] == "^"
        else (len(steps) - 1, [first, *rest])
    )


def _build_path_tree(paths: Iterable[Sequence[str]]) -> Tree:
    tree = {}
    for path in paths:
        node = tree
        for step in path:
            node = node.setdefault(step, {})
    return tree


def _fields(tree: Tree) -> str:
    """Build the schema DDL for `tree`. Any element may repeat, so each is typed as an array."""
    field_ddls = ["`#text` ARRAY<STRING>"]
    for step, subtree in tree.items():
        data_type = "STRING" if step[0] == "@" else f"ARRAY<STRUCT<{_fields(subtree)}>>"
        field_ddls.append(f"{name(step)} {data_type}")
    return ", ".join(field_ddls)


def _read_elements(
    spark: SparkSession,
    location: Location,
    encodings: Encodings,
    row_tag: str,
    tree: Tree,
) -> DataFrame:
    """Read each `row_tag` element into a `top` column. The XML source ignores encoding
    declarations, so each declared encoding gets its own scan that skips the other files.
    """
    path_filters = {
        encoding: is_in("path", paths)
        for encoding, paths in encodings.items()
        if encoding
    }
    path_filters["UTF-8"] = (
        f"NOT {is_in('path', [path for paths in encodings.values() for path in paths])}"
    )
    element_struct = f"struct({', '.join(map(name, ['#text', *tree]))})"
    output_columns = columns(
        path="_metadata.file_path",
        is_corrupt="_corrupt IS NOT NULL",
        top=element_struct,
        found="0",
    )
    schema = f"{_fields(tree)}, _corrupt STRING"
    return union_all(
        spark.read.load(
            location,
            "xml",
            schema,
            rowTag=row_tag,
            encoding=encoding,
            **_XML_READ_OPTIONS,
        )
        .select(*output_columns)
        .filter(path_filter)
        for encoding, path_filter in path_filters.items()
    )


def _detect_other_encodings(spark: SparkSession, location: Location) -> Encodings:
    """Pre-scan for non-UTF-8 files, as the XML source fails the whole job on undecodable bytes."""
    tags_df = spark.read.text(location, lineSep=">").selectExpr(
        "*", "_metadata.file_path AS path"
    )
    declared_encoding = f"regexp_extract(value, {literal(_DECLARED_ENCODING)})"
    aggregations = columns(
        declared=f"min(IF(startswith(value, '<?xml'), {declared_encoding}, NULL))",
        is_utf8="bool_and(is_valid_utf8(value))",
        is_utf16="bool_or(substring(binary(value), 1, 2) IN (X'FFFE', X'FEFF'))",
    )
    # The XML source detects a UTF-16 byte-order mark automatically.
    default_encoding = "IF(is_utf8 OR is_utf16, 'UTF-8', NULL)"
    charset_expr = "try_reflect('java.nio.charset.Charset', 'forName', nvl(declared, 'UTF-8')) AS known"
    encoding_columns = columns(
        encoding=f"IF(known NOT IN ('UTF-8', 'US-ASCII'), known, {default_encoding})"
    )
    files_df = (
        tags_df.groupBy("path")
        .agg(*aggregations)
        .selectExpr("*", charset_expr)
        .select("path", *encoding_columns)
    )
    non_utf8_groups = files_df.filter("NOT encoding <=> 'UTF-8'").groupBy("encoding")
    return dict(non_utf8_groups.agg(*columns(paths="collect_list(path)")).collect())


def _cell_expr(element: Sql, path: Sequence[str], joiner: str) -> Sql:
    """Build SQL that joins the non-empty texts at `path`; null if the result is a null marker."""
    matches = f"array({element})"
    for step in path if path[-1][0] == "@" else [*path, "#text"]:
        matches = f"array_compact(transform({matches}, _each -> _each.{name(step)}))"
        if step[0] not in "@#":
            matches = f"flatten({matches})"
    direct_text = cells.trim_whitespace("concat_ws('', _pieces)")
    texts = f"array_remove(transform({matches}, _pieces -> {direct_text}), '')"
    return cells.text(f"array_join({texts}, {literal(joiner)})", cells.XML_NULL_VALUES)
