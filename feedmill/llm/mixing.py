"""Interleave sources so that every prefix of the mixture matches the target weights.

Each source is split into blocks, which are assigned slots by proportionate-fair scheduling (see
`pfair`). The schedule depends only on the weights and block counts. Each task computes one range of
slots from these, and the blocks are then joined to the schedule.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.functions.sql import columns
from feedmill.llm.corpus import DOCUMENT_KEY, TEXT, alias_passthrough_columns
from feedmill.llm.pfair import RangeSummary, Schedule, ScheduledBlock, slot_quotas
from feedmill.llm.storage import checkpoint_result
from feedmill.llm.totals import with_prefix_sum
from feedmill.operators.lookup import join_lookup

BLOCK_CHARS = 16_384
# Each task schedules about `RANGE_BLOCKS` blocks, plus `_BLOCKS_PER_QUEUE` per queue it must track.
RANGE_BLOCKS = 2**14
_BLOCKS_PER_QUEUE = 32
_BATCH_TURNS = 50_000

# Document size includes one extra character for the trailing separator.
_DOC_SIZE_EXPR = f"length({TEXT}) + 1L"
_ADDED_COLUMNS = (
    "epoch",
    "start",
    "length",
    "block",
    "offset",
    "release",
    "deadline",
    "slot",
    "selected",
)

Weights = Mapping[str | None, float] | DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_chars: int = BLOCK_CHARS,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Interleave `docs` (`doc_id`, `text`, `source`) so that every prefix matches `weights`.

    Each source's documents are shuffled using `seed`, concatenated for `epochs` passes, and split
    into blocks of `block_chars`. Returns one row per document span in a block, with its `epoch`,
    its `start` and `length` in the text (including one trailing separator), its `block` and
    `offset` within that block, and the block's `release`, `deadline` and `slot`. Existing columns
    with these names are replaced. Order by `slot` and `offset` to read the mixture. Rows before the
    first slot whose source is exhausted are flagged as `selected`; after that, the remaining
    sources continue in proportion to their weights.

    `weights` is a mapping or a `(source, weight)` DataFrame with one row per source. It defaults to
    `size_weights`, which selects every row. The weight for `None` is shared by the null source and
    all unlisted sources. Weights are relative and never rounded, and weights for absent sources are
    ignored. Rows without a weight get a null slot. Null text is treated as empty, long texts span
    multiple blocks, duplicate rows count separately, and empty input produces empty output.
    """
    if weights is None:
        weights = size_weights(docs, block_chars, epochs)
    if not isinstance(weights, DataFrame):
        sources = pa.array(list(weights), pa.string())
        values = pa.array(list(map(float, weights.values())), pa.float64())
        weights = docs.sparkSession.createDataFrame(
            pa.table({"source": sources, "weight": values})
        )
    if block_chars < 1 or epochs < 1 or not weights.filter("weight < 0").isEmpty():
        raise ValueError(
            "block_chars and epochs must be positive, and no weight negative"
        )
    aliased_cols, restored_cols = alias_passthrough_columns(docs, *_ADDED_COLUMNS)
    sized_docs = docs.select(
        *aliased_cols, "source", *columns(document=DOCUMENT_KEY, size=_DOC_SIZE_EXPR)
    )
    source_queues = checkpoint_result(_assign_queues(sized_docs, weights))
    block_count_col = columns(
        supply=f"(epoch_size * {epochs} + {block_chars - 1}) DIV {block_chars}"
    )
    queues = source_queues.select("queue", *block_count_col).distinct()
    weighted_queues = join_lookup(
        queues, weights.selectExpr("source AS queue", "weight"), ["queue"], "inner"
    )
    spans = _split_into_blocks(
        join_lookup(sized_docs, source_queues, ["source"]), block_chars, epochs, seed
    )
    scheduled = join_lookup(
        spans, _build_schedule(weighted_queues.filter("weight > 0")), ["queue", "block"]
    )
    return scheduled.fillna(False, "selected").select(*restored_cols, *_ADDED_COLUMNS)


def size_weights(
    docs: DataFrame, block_chars: int = BLOCK_CHARS, epochs: int = 1
) -> DataFrame:
    """Return `(source, weight)`, weighting each source (including null) by its block count."""
    weight_col = columns(
        weight=f"(sum({_DOC_SIZE_EXPR}) * {epochs} + {block_chars - 1}) DIV {block_chars}"
    )
    return checkpoint_result(docs.groupBy("source").agg(*weight_col))


def select_mixed_documents(
    mixture: DataFrame, budget_blocks: int | None = None
) -> DataFrame:
    """Return whole documents from `mix_sources` output in mixture order, excluding unweighted
    sources. If `budget_blocks` is set, keep only documents that start within that many slots.
    """
    slot_filter = (
        "slot IS NOT NULL" if budget_blocks is None else f"slot < {int(budget_blocks)}"
    )
    return (
        mixture.filter(f"start = 0 AND {slot_filter}")
        .orderBy("slot", "offset")
        .drop(*_ADDED_COLUMNS)
    )


def _assign_queues(sized_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `(source, queue, epoch_size)`. Each source in `weights` gets its own queue, and the
    rest share the null queue."""
    source_sizes = sized_docs.groupBy("source").agg(*columns(size="sum(size)"))
    source_queues = join_lookup(
        source_sizes, weights.selectExpr("source", "source AS queue"), ["source"]
    )
    queue_sizes = source_queues.groupBy("queue").agg(*columns(epoch_size="sum(size)"))
    return join_lookup(source_queues.drop("size"), queue_sizes, ["queue"])


def _build_schedule(queues: DataFrame) -> DataFrame:
    """Return a `ScheduledBlock` row with a `selected` flag for every block in `queues`.

    `queues` has columns `queue`, `weight` and `supply` (the block count). Each queue is scheduled
    with an extra sentinel block, whose slot shows where the queue is exhausted.
    """
    num_queues, num_blocks = queues.selectExpr(
        "count(*)", "coalesce(sum(supply), 0)"
    ).first()
    num_ranges = 1 + num_blocks // (RANGE_BLOCKS + _BLOCKS_PER_QUEUE * num_queues)

    def create_schedule(table: pa.Table) -> Schedule:
        block_counts = [count + 1 for count in table["supply"].to_pylist()]
        return Schedule(
            slot_quotas(table["weight"].to_pylist()), block_counts, num_ranges
        )

    def summarize_range(table: pa.Table) -> pa.Table:
        summary_arrays = map(
            pa.array, zip(*create_schedule(table).marks(table["part"][0].as_py()))
        )
        return pa.table(
            [*table.columns, *summary_arrays],
            [*table.schema.names, *RangeSummary._fields],
        )

    def schedule_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("queue")
        range_blocks = create_schedule(table).turns(
            table["part"][0].as_py(), table["room"].to_pylist()
        )
        for block_batch in batched(range_blocks, _BATCH_TURNS):
            queue_indices, *block_arrays = map(pa.array, zip(*block_batch))
            queue_names, block_counts = (
                table.select(["queue", "supply"]).take(queue_indices).columns
            )
            yield from pa.table(
                [queue_names, *block_arrays, block_counts],
                [*ScheduledBlock._fields, "supply"],
            ).to_batches()

    def apply_by_range(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            df.repartition(num_ranges, "part")
            .groupBy("part")
            .applyInArrow(func, schema)
        )

    range_cols = columns(
        weight="double(weight)", part=f"explode(sequence(0, {num_ranges - 1}))"
    )
    ranges = queues.select("queue", "supply", *range_cols)
    input_schema = ranges.schema.toNullable().toDDL()
    summaries = apply_by_range(
        ranges,
        summarize_range,
        f"{input_schema}, {_bigint_schema(RangeSummary._fields)}",
    )
    backlog_limit_col = columns(
        room="""min(since_release) OVER (PARTITION BY queue, released ORDER BY part)
            - min(lowest) OVER (PARTITION BY queue ORDER BY part)"""
    )
    output_schema = (
        f"queue STRING, {_bigint_schema([*ScheduledBlock._fields[1:], 'supply'])}"
    )
    schedule = checkpoint_result(
        apply_by_range(
            summaries.select("*", *backlog_limit_col), schedule_range, output_schema
        )
    )
    (cutoff_slot,) = (
        schedule.filter("block = supply").selectExpr("coalesce(min(slot), 0)").first()
    )
    return schedule.filter("block < supply").select(
        *ScheduledBlock._fields, *columns(selected=f"slot < {cutoff_slot}")
    )


def _bigint_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} BIGINT" for name in names)


def _split_into_blocks(
    docs: DataFrame, block_chars: int, epochs: int, seed: int
) -> DataFrame:
    with_epoch = docs.selectExpr("*", f"explode(sequence(0, {epochs - 1})) AS epoch")
    with_group_key = with_epoch.select("*", *columns(reading="struct(queue, epoch)"))
    sort_key = f"xxhash64({int(seed)}, epoch, document)"
    positioned = with_prefix_sum(
        with_group_key, "reading", sort_key, "size", into="before"
    )
    positioned = positioned.select(
        "*", *columns(position="epoch * epoch_size + before")
    )
    block_range = (
        f"sequence(position DIV {block_chars}, (position + size - 1) DIV {block_chars})"
    )
    start = f"greatest(position, block * {block_chars})"
    end = f"least(position + size, (block + 1) * {block_chars})"
    span_cols = columns(
        start=f"{start} - position",
        length=f"{end} - {start}",
        offset=f"{start} % {block_chars}",
    )
    return positioned.selectExpr("*", f"explode({block_range}) AS block").select(
        "*", *span_cols
    )
