"""Match JSON documents against any number of lookups, each with its own dotted paths and values.

This is a relational division: a document matches if it contains every `(path, value)` term of a
lookup. An inverted index finds the documents that contain a lookup's rarest term. Many lookups may
share that term, so candidates are paired with the lookups' distinct path sets rather than with the
lookups themselves. A document's values at those paths then form an equi-join key.

A document has one row per candidate path set, so these rows are kept narrow: the path set is
represented by a numeric id, `_shape`, and the key contains only the values.
"""

from pyspark.sql import DataFrame

from feedmill.functions.json_text import variant_type, parse_json_value
from feedmill.functions.sql import Sql, columns, evaluate_once, literal, struct
from feedmill.operators.lookup import join_lookup, prefilter_by_key
from feedmill.sinks.folders import StagingArea

# Added to every document so that a lookup with no terms matches all of them.
_WILDCARD_TERM = struct({"path": "''", "value": "''"})
_JOIN_KEYS = ["_shape", "_values"]
_LOOKUP_COLUMNS = ("_lookup", "_shape")


def find_documents(
    documents: DataFrame, lookups: DataFrame, stage: StagingArea
) -> DataFrame:
    """Join each lookup to the documents in its `collection_name` that meet all its `conditions`.

    `lookups` has `lookup_id` and `conditions`, a map from paths to variants; null values are
    ignored. A value matches only an equal string, boolean or number of the same kind. Paths
    traverse the first element of an array, and invalid JSON has no terms. `documents` must have a
    unique `stored_id`.

    Returns `collection_name`, `lookup_id`, `path_count` and the remaining document columns except
    `doc_json`. Document columns are null for unmatched lookups. Identical lookups are deduplicated,
    keeping the lowest id.
    """
    entries = f"transform(map_entries(conditions), _entry -> {_encode_term('_entry.key', '_entry.value')})"
    lookup_terms = f"sort_array(filter(coalesce({entries}, array()), _term -> _term.value IS NOT NULL))"
    grouped_lookups = lookups.groupBy("collection_name", *columns(terms=lookup_terms))
    distinct_lookups = grouped_lookups.agg(*columns(lookup_id="min(lookup_id)"))
    staged_lookups = stage(
        distinct_lookups.select("*", *columns(_lookup="monotonically_increasing_id()"))
    )
    with_paths = staged_lookups.select("*", *columns(_paths="terms.path"))
    path_sets = with_paths.select("collection_name", "_paths").distinct()
    shapes = stage(
        path_sets.select("*", *columns(_shape="monotonically_increasing_id()"))
    )
    lookups_with_shape = join_lookup(with_paths, shapes, path_sets.columns, "inner")
    path_depths = "transform(_paths, _path -> size(split(_path, '[.]')))"
    (max_depth,) = shapes.selectExpr(
        f"coalesce(max(array_max({path_depths})), 1)"
    ).first()

    filtered_docs = prefilter_by_key(documents, shapes.select("collection_name"))
    parsed = filtered_docs.select(
        "*", *columns(_body=evaluate_once(parse_json_value("doc_json")))
    )
    doc_columns = documents.drop("collection_name", "doc_json").columns
    terms = f"sort_array({_extract_terms('_body', literal(''), max_depth)})"
    index_columns = columns(_document="monotonically_increasing_id()", _held=terms)
    doc_terms = stage(parsed.select("collection_name", *doc_columns, *index_columns))

    # Force a sort-merge join: compressed terms can look small enough to broadcast when they are not.
    with_shapes = doc_terms.join(
        _find_candidate_shapes(lookups_with_shape, doc_terms, stage).hint("merge"),
        "_document",
    )
    exploded = with_shapes.select(
        *doc_columns, "_held", *columns(_shape="explode(_shapes)")
    )
    candidates = join_lookup(
        exploded, shapes.select("_shape", "_paths"), ["_shape"], "inner"
    )
    terms_at_paths = evaluate_once(
        "filter(_held, _term -> array_contains(_paths, _term.path))"
    )
    complete = candidates.select("*", *columns(terms=terms_at_paths)).filter(
        "size(terms) = size(_paths)"
    )
    # Values are JSON-encoded, so joining them with commas is unambiguous.
    join_key = columns(_shape="_shape", _values="array_join(terms.value, ',')")
    lookup_columns = (
        "_lookup",
        "collection_name",
        "lookup_id",
        *columns(path_count="size(terms)"),
    )
    keyed_lookups = lookups_with_shape.select(*lookup_columns, *join_key).hint("merge")
    matched = stage(
        join_lookup(
            complete.select(*doc_columns, *join_key), keyed_lookups, _JOIN_KEYS, "inner"
        ).drop(*_JOIN_KEYS)
    )
    unmatched = staged_lookups.select(*lookup_columns).join(
        matched.select("_lookup").distinct(), "_lookup", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "collection_name", "lookup_id", "path_count", *doc_columns
    )


def _find_candidate_shapes(
    lookups: DataFrame, doc_terms: DataFrame, stage: StagingArea
) -> DataFrame:
    """Return `(_document, _shapes)`: the shapes of lookups whose rarest term is in the document.

    A term that appears in no document counts as the rarest. Terms are compared by hash, since a
    collision only adds a false-positive candidate.
    """

    def build_postings(df: DataFrame, terms_column: str, *id_columns: str) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode({terms_column} || array({_WILDCARD_TERM})) AS _term"
        )
        return exploded.select(
            *id_columns, *columns(token="xxhash64(collection_name, _term)")
        )

    index = build_postings(doc_terms, "_held", "_document")
    lookup_tokens = build_postings(lookups, "terms", *_LOOKUP_COLUMNS)
    with_frequency = join_lookup(
        lookup_tokens, index.groupBy("token").count(), ["token"]
    )
    rarest_agg = columns(token="min_by(token, coalesce(count, 0))")
    # Ties may be broken arbitrarily, but stage the result so that a retried task sees the same term.
    rarest_tokens = stage(
        with_frequency.groupBy(*_LOOKUP_COLUMNS).agg(*rarest_agg).drop("_lookup")
    )
    shapes_by_token = rarest_tokens.groupBy("token").agg(
        *columns(_shapes="collect_set(_shape)")
    )
    candidates = join_lookup(index, shapes_by_token, ["token"], "inner").repartition(
        "_document"
    )
    distinct_shapes = columns(_shapes="array_distinct(flatten(collect_list(_shapes)))")
    return candidates.groupBy("_document").agg(*distinct_shapes)


def _encode_term(path: Sql, value: Sql) -> Sql:
    """Build a `(path, value)` term, prefixing integers because 7.0 and 7 serialise to the same JSON."""
    encoded = f"IF({variant_type(value)} = 'BIGINT', '#', '') || nullif(to_json({value}), 'null')"
    return struct({"path": path, "value": encoded})


def _extract_terms(value: Sql, prefix: Sql, depth: int) -> Sql:
    """Flatten an object into terms up to `depth` levels, skipping dotted keys, which no path can address."""
    member = f"_member_{depth}"
    members = f"map_entries(try_cast({value} AS MAP<STRING, VARIANT>))"
    addressable_members = f"filter(coalesce({members}, array()), {member} -> NOT contains({member}.key, '.'))"
    path = f"{prefix} || {member}.key"
    member_value = f"{member}.value"
    child = f"coalesce(try_variant_get({member_value}, '$[0]'), {member_value})"
    nested_terms = (
        _extract_terms(child, f"{path} || '.'", depth - 1) if depth > 1 else "array()"
    )
    member_terms = f"IF({variant_type(member_value)} IN ('OBJECT', 'ARRAY'), {nested_terms}, array({_encode_term(path, member_value)}))"
    return f"flatten(transform({addressable_members}, {member} -> {member_terms}))"
