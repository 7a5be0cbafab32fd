"""Metadata-driven loads for markets whose settings and per-market layouts are stored in tables."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.functions.json_text import (
    OVERRIDDEN_KEY_PREFIX,
    as_string,
    parse_json_value,
)
from feedmill.functions.sql import (
    Sql,
    array,
    case_when,
    columns,
    is_in,
    literal,
    struct_of_columns,
    struct,
)
from feedmill.models import MODELS
from feedmill.operators import ledger, stored_layouts
from feedmill.operators.assembly import DELIVERY_COLUMNS
from feedmill.operators.deliveries import DELIVERY_ORDER
from feedmill.operators.lookup import join_lookup
from feedmill.operators.matching import match_files, anchored_regex
from feedmill.operators.merging import CONFIGURABLE_POLICIES
from feedmill.operators.parser_checks import validate_parser_configs
from feedmill.operators.rowsets import last_per_key
from feedmill.operators.rules import ID_PREFIX, document_id
from feedmill.operators.scopes import (
    METADATA_COLUMNS,
    ComparedFields,
    market_scope_keys,
    model_scopes,
)
from feedmill.plans.inputs import list_documents, open_document_store
from feedmill.sinks.folders import StagingArea, scratch
from feedmill.sinks.replacement import get_loads_from_documents, replace_scopes
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import TableChange, overwrite_with
from feedmill.sources.tables import read_table
from feedmill.spec import Type

_FEED_KEYS = ("market_id", "feed_no")
# File-level columns are repeated on every row, so most settings are joined after the file is read.
_FILE_COLUMNS = ("market_row", "is_set")
_MARKET_COLUMNS = (
    *METADATA_COLUMNS,
    "id_prefix",
    "scope_keys",
    "model_scopes",
    "merge_keys",
    "merge_policy",
)


def load_onboarded_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `onboard_files` using the settings in `onboard_markets` and `parser_configs`.

    Writes the collections, `ledger`, `loads` and `rejects` like any load, plus `faulty_markets`
    with the validation errors. Files matched to an invalid market are not reassigned to other
    markets; they are loaded once it is fixed. Returns the documents of all built-in models.
    """
    store = open_document_store(spark, data_dir, out_dir)
    files = read_table(spark, data_dir, "onboard_files")
    config_versions = read_table(spark, data_dir, "parser_configs")
    with scratch(spark) as stage:
        configs = stage(
            last_per_key(config_versions, [*_FEED_KEYS, "model"], ["config_id"])
        )
        markets = stage(
            _validate_markets(read_table(spark, data_dir, "onboard_markets"), configs)
        )
        valid_markets = markets.filter("size(faults) = 0")
        readers = stored_layouts.build_feed_readers(
            configs.join(valid_markets, "market_id", "left_semi")
        )
        matched = match_files(files.drop("payload"), markets, *_FILE_COLUMNS)
        listing = join_lookup(
            matched.drop("field_sep", "quote_mark"), stage(readers), _FEED_KEYS, "inner"
        )
        errors = markets.selectExpr("market_id", "explode(faults) AS fault")
        changes = {"faulty_markets": overwrite_with(errors)}
        if (
            pending := ledger.get_pending_files(
                listing, files, store.warehouse.find("ledger")
            )
        ) is not None:
            changes |= _load(
                pending, markets, store, _get_compared_fields(valid_markets), stage
            )
        store.warehouse.commit(changes)
    return list_documents(store, MODELS)


def _load(
    files: DataFrame,
    markets: DataFrame,
    store: DocumentStore,
    compared: dict[str, list[ComparedFields]],
    stage: StagingArea,
) -> dict[str, TableChange]:
    sparse_columns = columns(
        file=f"IF(row_no = 0, {struct_of_columns([*ledger.FILE_COLUMNS, *_FILE_COLUMNS])}, NULL)",
        record="IF(failed_field IS NULL, record, NULL)",
        cells="IF(failed_field IS NULL, NULL, cells)",
    )
    parsed = stored_layouts.read_records(files)
    row_columns = (*stored_layouts.RECORD_ORDER, "model", "targets", "failed_field")
    rows = stage(parsed.select(*row_columns, *sparse_columns))
    headers_by_file = rows.filter("row_no = 0").groupBy("file_id")
    file_statuses = headers_by_file.agg(
        *columns(file="max_by(file, coalesce(file.fault, ''))")
    )
    outcomes = stage(
        ledger.resolve_file_outcomes(
            stage(file_statuses.select("file.*")), "is_set", stage
        )
    )
    accepted_files = outcomes.filter("outcome = 'processed'").select(
        "file_id",
        "market_row",
        "market_id",
        "primary_model",
        "channel",
        *DELIVERY_ORDER,
    )
    processed_files = stage(
        accepted_files.join(
            markets.select("market_row", *_MARKET_COLUMNS), "market_row"
        )
    )

    all_documents = stage(
        _build_documents(rows.filter("record IS NOT NULL"), processed_files), "model"
    )
    documents_by_model = {
        model: all_documents.filter(f"model = {literal(model)}")
        .select("*", *columns(**stored_layouts.typed_fields(model)))
        .drop("model", "record")
        for model in MODELS
    }
    new_valid_files = outcomes.filter("is_new AND fault IS NULL")
    rejects = rows.filter("failed_field IS NOT NULL").join(
        new_valid_files, "file_id", "left_semi"
    )
    loads = stage(get_loads_from_documents(documents_by_model, processed_files))
    return {
        **replace_scopes(store, documents_by_model, loads, stage, compared),
        "rejects": TableChange(rejects.drop("file", "record", "targets", "priority")),
        "ledger": ledger.entries(outcomes),
    }


def _build_documents(accepted: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the merged records of all models with their document IDs and delivery metadata."""
    records = accepted.join(processed_files, "file_id")
    merge_keys = expr("IF(model = primary_model, merge_keys, NULL)")
    merged = stored_layouts.merge_primary_records(
        records.withColumn("merge_keys", merge_keys)
    )
    lineage_columns = ("place.file_id", "place.sheet_pos", "place.row_no")
    doc_id = document_id(
        "IF(model = primary_model, id_prefix, NULL)", "model", lineage_columns
    )
    return merged.join(
        processed_files.filter("file_id = delivery_id"), "delivery_id"
    ).select(
        *columns(doc_id=doc_id),
        *DELIVERY_COLUMNS,
        "place.file_id",
        "place.row_no",
        "model",
        "record",
    )


def _validate_markets(markets: DataFrame, configs: DataFrame) -> DataFrame:
    """Add each market's validation errors (`faults`) and the derived settings its files inherit."""
    invalid_configs = (
        validate_parser_configs(configs)
        .selectExpr("config_id", "true AS is_faulty")
        .distinct()
    )
    configs_by_market = configs.join(invalid_configs, "config_id", "left").groupBy(
        "market_id"
    )
    layout_agg = columns(
        layout=f"collect_list({struct_of_columns(['feed_no', 'model', 'is_faulty'])})"
    )
    effective_layout = "filter(coalesce(layout, array()), part -> part.feed_no BETWEEN 1 AND size(feeds))"
    enriched_markets = (
        markets.join(configs_by_market.agg(*layout_agg), "market_id", "left")
        .withColumn("layout", expr(effective_layout))
        .withColumn("lifecycles", expr(_effective_lifecycles()))
    )
    error_exprs = (
        f"IF({condition}, {literal(message)}, NULL)"
        for message, condition in _market_error_conditions().items()
    )
    derived_columns = columns(
        faults=f"array_compact({array(error_exprs)})",
        market_row="monotonically_increasing_id()",
        is_set="size(feeds) > 1",
        id_prefix=ID_PREFIX,
        scope_keys=market_scope_keys(terms="NULL", predicate="NULL"),
        model_scopes=model_scopes(),
        field_sep="string(NULL)",
        quote_mark="string(NULL)",
    )
    return enriched_markets.select("*", *derived_columns)


def _effective_lifecycles() -> Sql:
    """Select the first lifecycle per layout model and parse its query into `members` and `terms`."""
    is_effective = """array_contains(layout.model, entry.model)
        AND array_position(lifecycles.model, entry.model) = at + 1"""
    query = parse_json_value("coalesce(entry.query, '{}')")
    query_map = f"try_cast({query} AS MAP<STRING, VARIANT>)"
    deduplicated = f"map_filter({query_map}, (field, _) -> NOT startswith(field, {literal(OVERRIDDEN_KEY_PREFIX)}))"
    members = (
        f"transform_values({deduplicated}, (field, value) -> {as_string('value')})"
    )
    pairs = f"transform(array_sort(map_entries({members})), pair -> array(pair.key, pair.value))"
    struct_fields = {
        "model": "entry.model",
        "predicate": "entry.predicate",
        "members": members,
    }
    struct_fields["terms"] = f"nullif(flatten({pairs}), array())"
    return f"transform(filter(lifecycles, (entry, at) -> {is_effective}), entry -> {struct(struct_fields)})"


def _market_error_conditions() -> dict[str, Sql]:
    def get_field_names(model: Sql, *field_types: Type) -> Sql:
        fields_by_model = {
            m: [field for field in schema if schema[field] in field_types]
            for m, schema in MODELS.items()
        }
        return case_when(
            (f"{model} = {literal(m)}", literal(fields))
            for m, fields in fields_by_model.items()
        )

    comparable_fields = f"concat({get_field_names('own.model', Type.TEXT)}, array('owner_name', 'country', 'lang'))"
    return {
        "its primary model is unknown": f"NOT {is_in('primary_model', MODELS)}",
        "it has no feed": "size(feeds) = 0",
        "its file pattern is missing or invalid": f"""
            size(feeds) = 1 AND {anchored_regex("get(feeds, 0).file_pattern")} IS NULL""",
        "a feed has no parser configuration": "size(array_distinct(layout.feed_no)) < size(feeds)",
        "a parser configuration is faulty": "exists(layout, part -> part.is_faulty)",
        "a merge key is no field of its primary model": f"""
            array_size(array_except(merge_keys, {get_field_names("primary_model", *Type)})) > 0""",
        "its merge policy is unknown": f"NOT {is_in('merge_policy', CONFIGURABLE_POLICIES)}",
        "a lifecycle query does not compare text fields with texts": f"""
            exists(lifecycles, own -> own.members IS NULL
                OR exists(map_values(own.members), text -> text IS NULL)
                OR size(array_except(map_keys(own.members), {comparable_fields})) > 0)""",
    }


def _get_compared_fields(markets: DataFrame) -> dict[str, list[ComparedFields]]:
    """Collect the distinct field sets that lifecycles compare; the model schemas bound their count."""
    lifecycles = markets.selectExpr("inline(lifecycles)").filter("terms IS NOT NULL")
    field_sets = lifecycles.selectExpr(
        "model", "array_sort(map_keys(members)) AS fields"
    ).distinct()
    fields_by_model = defaultdict(list)
    for model, fields in sorted(
        field_sets.filter("fields <> array('owner_name')").collect()
    ):
        fields_by_model[model].append(fields)
    return fields_by_model
