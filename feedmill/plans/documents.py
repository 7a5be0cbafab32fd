"""Build documents with ids and market metadata from the sheet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill import layouts
from feedmill.functions import cells
from feedmill.functions.sql import columns, literal, struct_of_columns
from feedmill.layouts import FEED_ORDER, PERSON_KEY
from feedmill.operators import nesting
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.merging import MergePolicy, merge_records
from feedmill.operators.rules import (
    MarketRules,
    Tables,
    run_rules,
    union_with_label,
    add_market_metadata,
)
from feedmill.operators.scopes import METADATA_COLUMNS
from feedmill.operators.validation import is_accepted, get_rejected_rows
from feedmill.plans import inputs
from feedmill.sinks.outputs import RunOutputs
from feedmill.sources.tables import read_table


def apply_market_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default market rules: add metadata, full names, and ids for the primary model."""
    records = union_with_label(inputs.read_person_models(spark, data_dir), "model")
    return add_market_metadata(
        records, read_table(spark, data_dir, "markets"), "model"
    ).select(
        "model",
        "row_id",
        *PERSON_KEY,
        "full_name",
        "source_country",
        *inputs.flat_metadata_columns(),
        "id_prefix",
        *columns(doc_id="IF(id_prefix IS NULL, NULL, doc_id)"),
    )


def export_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted dealers to `dealers` and `dealer_export` (JSON Lines, null fields omitted)."""
    sites = inputs.read_dealer_sites(
        spark, data_dir, layouts.ADDRESS, layouts.SERVICE_CODES
    )
    enriched = add_market_metadata(
        sites, read_table(spark, data_dir, "markets"), "'dealer'"
    )
    fields = (
        "dealer_id",
        "site_id",
        "dealer_name",
        "address",
        "services",
        *METADATA_COLUMNS,
    )
    outputs = RunOutputs(spark, out_dir)
    dealers = outputs.write("dealers", enriched.select("row_id", *fields))
    outputs.write("dealer_export", dealers.drop("row_id"), file_format="json")
    return dealers.select(
        "row_id", *columns(document=f"to_json({struct_of_columns(fields)})")
    )


def build_person_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one document per person from all feeds, with occupations and household size.

    Writes `persons`, a JSON Lines copy in `person_export`, and `quarantine` with the rejected
    rows and orphaned household rows.
    """
    tables = _merge_persons(inputs.read_person_models(spark, data_dir))
    grouped_occupations = tables["occupation"].groupBy(*PERSON_KEY, "occupation")
    occupations = grouped_occupations.agg(*columns(row_id="min(row_id)"))
    with_household_size = nesting.fill_from_children(
        tables["person"],
        tables["dependent"],
        PERSON_KEY,
        ["row_id"],
        ["members"],
        MergePolicy.LAST,
    )
    persons = nesting.attach_list(
        with_household_size,
        occupations,
        PERSON_KEY,
        ["row_id"],
        element="occupation",
        path="occupations",
    )
    documents = add_market_metadata(
        persons, read_table(spark, data_dir, "markets"), "'person'"
    )
    outputs = RunOutputs(spark, out_dir)
    written = outputs.write_all(
        persons=documents.drop("filled_count", "id_prefix"),
        quarantine=_find_invalid_person_rows(spark, data_dir),
    )["persons"]
    outputs.write("person_export", written, file_format="json")
    return written.select(
        *PERSON_KEY,
        "full_name",
        "gender",
        "source_country",
        "age",
        *columns(occupations=cells.joined("occupations", "|")),
        "members",
        "owner_name",
        "country",
        "lang",
    )


def unify_person_ids(tables: Tables) -> Tables:
    """Market rule: normalize numeric person ids in all models, so `01007` merges with `1007`."""
    normalized_id = expr(
        f"coalesce(string({cells.parse_strict_integer('person_id')}), person_id)"
    )
    return {
        model: rows.withColumn("person_id", normalized_id)
        for model, rows in tables.items()
    }


def keep_adults(tables: Tables) -> Tables:
    """Market rule: drop persons known to be under 18, then drop all orphaned household rows."""
    adults = tables["person"].filter("age IS NULL OR age >= 18")
    adult_keys = adults.select(*PERSON_KEY)
    return {
        model: (
            adults
            if model == "person"
            else join_lookup(rows, adult_keys, PERSON_KEY, "left_semi")
        )
        for model, rows in tables.items()
    }


MULTILANGUAGE_RULES = MarketRules(
    "multilanguage", before_merge=[unify_person_ids], after_merge=[keep_adults]
)


def apply_custom_rules(
    spark: SparkSession,
    data_dir: str,
    rule_sets: Sequence[MarketRules] = (MULTILANGUAGE_RULES,),
) -> DataFrame:
    """Add metadata and merge each market's person feeds, applying its pre- and post-merge rules.

    By default, multilanguage markets normalize ids before the merge and keep only adults after
    it; all other markets only merge. Returns the records of all three models.
    """
    markets = read_table(spark, data_dir, "markets")
    models = inputs.read_person_models(spark, data_dir)
    enriched = {
        model: add_market_metadata(rows, markets, literal(model))
        for model, rows in models.items()
    }
    return union_with_label(
        run_rules(enriched, markets, rule_sets, _merge_persons), "model"
    ).select(
        "model",
        "row_id",
        "doc_id",
        *PERSON_KEY,
        "full_name",
        "age",
        "source_rows",
        "occupation",
        "members",
        *inputs.flat_metadata_columns(),
    )


def _merge_persons(tables: Tables) -> Tables:
    """Merge person rows into one record per person.

    Ids and metadata come from the first row; other columns take the last non-null value.
    """
    first_record_columns = ("row_id", "doc_id", *METADATA_COLUMNS)
    merged_columns = tables["person"].drop(*PERSON_KEY, "feed_no", "full_name").columns
    policies = {
        c: MergePolicy.FIRST_RECORD if c in first_record_columns else MergePolicy.LAST
        for c in merged_columns
    }
    merged = merge_records(tables["person"], PERSON_KEY, FEED_ORDER, policies)
    return tables | {"person": inputs.with_full_name(merged)}


def _find_invalid_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    person_rows = read_table(spark, data_dir, "person_rows").selectExpr(
        "*", "0 AS sheet_no"
    )
    household_rows = read_table(spark, data_dir, "household_rows")
    accepted = household_rows.filter(is_accepted(layouts.HOUSEHOLD_FIELDS))
    orphans = nesting.find_orphans(
        accepted, inputs.read_persons(spark, data_dir), PERSON_KEY
    )
    return union_all(
        [
            get_rejected_rows(person_rows, layouts.PERSON_FIELDS),
            get_rejected_rows(household_rows, layouts.HOUSEHOLD_FIELDS),
            orphans.withColumnRenamed("orphan_reason", "reason"),
        ]
    )
