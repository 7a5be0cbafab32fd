"""Business rules: IDs and metadata applied to every market, and hooks for market-specific rules."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.sql import Sql, case_when, columns, literal
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.scopes import METADATA_COLUMNS

Tables = dict[str, DataFrame]
Rule = Callable[[Tables], Tables]

ID_PREFIX = """concat(
    concat_ws('_', country, IF(multilanguage, coalesce(lang, ''), NULL), owner_name),
    '_',
    coalesce(extra_prefix, ''))"""


def add_market_metadata(
    records_df: DataFrame, markets: DataFrame, model: Sql
) -> DataFrame:
    """Add market metadata, `id_prefix` and `doc_id`, dropping records from unknown markets."""
    metadata_df = markets.select(
        "market_id", "primary_model", *METADATA_COLUMNS, *columns(prefix=ID_PREFIX)
    )
    prefix = f"IF(primary_model = {model}, prefix, NULL)"
    id_columns = columns(
        id_prefix=prefix, doc_id=document_id(prefix, model, ["row_id"])
    )
    return records_df.join(metadata_df, "market_id").select(
        *records_df.columns, *METADATA_COLUMNS, *id_columns
    )


def document_id(prefix: Sql, model: Sql, lineage_ids: Sequence[Sql]) -> Sql:
    """Build a document ID from the optional prefix, the model and the record's lineage IDs.

    The ID is deterministic across reruns and unique without the risk of hash collisions.
    """
    return f"concat(coalesce({prefix}, ''), concat_ws(':', {', '.join([model, *lineage_ids])}))"


@dataclass(frozen=True)
class MarketRules:
    """Custom rules for the markets matching `applies_to`, a predicate on the `markets` table.

    Each rule receives the tables for all models, filtered to these markets, and returns the tables
    for the next step. It may modify, drop or add rows, fields and tables, but must preserve the
    lineage columns. IDs and market metadata are assigned before any rule runs.
    """

    applies_to: Sql
    before_merge: Sequence[Rule] = ()
    after_merge: Sequence[Rule] = ()


@dataclass(frozen=True)
class SqlRule:
    """A config-driven rule that sets fields on a model, then filters its records by `keep`."""

    model: str
    values: Mapping[str, Sql]
    keep: Sql = "true"

    def __call__(self, tables: Tables) -> Tables:
        updates = {field: F.expr(expr) for field, expr in self.values.items()}
        return tables | {
            self.model: tables[self.model].withColumns(updates).filter(self.keep)
        }


def run_rules(
    tables: Tables, markets: DataFrame, rule_sets: Sequence[MarketRules], merge: Rule
) -> Tables:
    """Run `merge` for each market with the pre- and post-merge rules of its first matching rule set."""
    if not rule_sets:
        return merge(tables)
    all_rule_sets = [*rule_sets, MarketRules("true")]
    first_match_index = case_when(
        (rule_set.applies_to, literal(index))
        for index, rule_set in enumerate(all_rule_sets)
    )
    results = []
    for index, rule_set in enumerate(all_rule_sets):
        market_ids_df = markets.filter(f"{first_match_index} = {index}").select(
            "market_id"
        )
        market_tables = {
            model: join_lookup(df, market_ids_df, ["market_id"], "left_semi")
            for model, df in tables.items()
        }
        for rule in (*rule_set.before_merge, merge, *rule_set.after_merge):
            market_tables = rule(market_tables)
        results.append(market_tables)
    return union_by_model(results)


def union_by_model(table_sets: Sequence[Tables]) -> Tables:
    models = dict.fromkeys(model for tables in table_sets for model in tables)
    return {
        model: union_all(tables[model] for tables in table_sets if model in tables)
        for model in models
    }


def union_with_label(tables: Tables, label_column: str) -> DataFrame:
    """Union all tables, recording each row's source table name in `label_column`."""
    return union_all(
        df.select("*", *columns(**{label_column: literal(model)}))
        for model, df in tables.items()
    )
