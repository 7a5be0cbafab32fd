import random
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import mixing, pfair, queries
from feedmill.llm.corpus import read_corpus
from feedmill.llm.mixing import mix_sources, select_mixed_documents, size_weights
from tests.llm import support
from tests.llm.support import create_df

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def create_corpus(spark, **counts):
    rng = random.Random(0)
    sources = Counter(counts).elements()
    rows = [
        (doc_id, source, "x" * rng.randint(0, 250))
        for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, SCHEMA, rows)


def assert_fair(order, weights):
    """Assert that each source is less than one block from its weighted share in every prefix."""
    block_counts = Counter()
    total_weight = sum(weights.values())
    for prefix_length, scheduled_source in enumerate(order, 1):
        block_counts[scheduled_source] += 1
        for source, weight in weights.items():
            assert (
                abs(
                    block_counts[source]
                    - Fraction(weight * prefix_length, total_weight)
                )
                < 1
            )


def get_source_order(segments):
    slots = sorted({(row.slot, row.source) for row in segments if row.selected})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    return [source for _, source in slots]


def reference_schedule(quotas):
    """Yield one period of the Pfair schedule by scanning every queue for each slot."""
    weights = {
        queue: Fraction(quota, sum(quotas))
        for queue, quota in enumerate(quotas)
        if quota
    }
    block_counts = Counter()
    for slot in range(sum(quotas)):
        released = [
            queue
            for queue in weights
            if floor(block_counts[queue] / weights[queue]) <= slot
        ]
        next_queue = min(
            released, key=lambda queue: ceil((block_counts[queue] + 1) / weights[queue])
        )
        block_counts[next_queue] += 1
        yield next_queue


def schedule_by_range(quotas, available_blocks, num_ranges):
    schedule = pfair.Schedule(quotas, available_blocks, num_ranges)
    marks = []
    for range_index in range(num_ranges):
        marks.append(schedule.marks(range_index))
        slack = [
            min(
                mark.since_release
                for mark in history
                if mark.released == history[-1].released
            )
            - min(mark.lowest for mark in history)
            for history in zip(*marks)
        ]
        yield from schedule.turns(range_index, slack)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 40), max_size=14), st.integers(1, 60)
)
def test_schedule_matches_reference_and_respects_block_windows(quotas, num_ranges):
    turns = list(schedule_by_range(quotas, quotas, num_ranges))
    assert [turn.queue for turn in turns] == list(reference_schedule(quotas))
    assert [turn.slot for turn in turns] == list(range(sum(quotas)))
    for queue, turn, release, deadline, slot in turns:
        weight = Fraction(quotas[queue], sum(quotas))
        assert (
            floor(turn / weight)
            == release
            <= slot
            < deadline
            == ceil((turn + 1) / weight)
        )
    assert_fair([turn.queue for turn in turns] * 2, dict(enumerate(quotas)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 9999), st.integers(0, 30)), max_size=8),
    st.integers(1, 9),
)
def test_schedule_respects_windows_when_queues_are_exhausted_early(queues, num_ranges):
    quotas = [quota for quota, _ in queues]
    available_blocks = [blocks for _, blocks in queues]
    turns = list(schedule_by_range(quotas, available_blocks, num_ranges))
    assert turns == list(pfair.Schedule(quotas, available_blocks).turns())
    assert (
        len({turn[:2] for turn in turns})
        == len({turn.slot for turn in turns})
        == sum(available_blocks)
    )
    assert all(turn.release <= turn.slot < turn.deadline for turn in turns)


def test_slot_quotas_reduce_weights_to_shortest_period():
    assert pfair.slot_quotas([0.7, 0.2, 0.1, 0]) == [7, 2, 1, 0]
    assert pfair.slot_quotas([1 / 3, 2 / 3]) == [1, 2]
    assert pfair.slot_quotas([2**0.5, 1]) == list((2**0.5).as_integer_ratio())


def test_large_weights_are_met_to_within_one_block(spark):
    weights = {"a": 140_009, "b": 70_001, "c": 30_011, None: 1}
    docs_df = create_df(
        spark,
        SCHEMA,
        [(0, source, "x" * (size - 1)) for source, size in weights.items()],
    )
    order = get_source_order(
        mix_sources(docs_df, weights, block_chars=1).drop("text").collect()
    )
    assert_fair(order, weights)
    assert Counter(order) == weights
    sources, quotas = zip(*weights.items())
    assert order == [
        sources[turn.queue] for turn in pfair.Schedule(quotas, quotas).turns()
    ]


@pytest.mark.parametrize("epochs", [1, 3])
def test_mixture_is_fair_until_a_source_is_exhausted(harsh_spark, monkeypatch, epochs):
    monkeypatch.setattr(mixing, "RANGE_BLOCKS", 1)
    docs_df = create_corpus(harsh_spark, web=400, code=90, books=30)
    weights = {"web": 7, "code": 3, "books": 2}
    segments = mix_sources(docs_df, weights, block_chars=100, epochs=epochs).collect()
    order = get_source_order(segments)
    assert_fair(order, weights)
    assert all(row.release <= row.slot < row.deadline for row in segments)
    assert {row.source for row in segments if not row.selected} == {"web", "code"}
    assert len(order) not in {row.slot for row in segments}

    doc_offsets, source_offsets = Counter(), Counter()
    for row in sorted(segments, key=lambda row: (row.block, row.offset)):
        assert row.start == doc_offsets[row.doc_id, row.epoch]
        assert row.block * 100 + row.offset == source_offsets[row.source]
        doc_offsets[row.doc_id, row.epoch] += row.length
        source_offsets[row.source] += row.length
    assert doc_offsets == {
        (r.doc_id, e): len(r.text) + 1 for r in docs_df.collect() for e in range(epochs)
    }


def test_order_depends_on_seed_but_not_shuffle_partitions(spark):
    def get_doc_order(session, seed):
        mixture_df = mix_sources(
            create_corpus(session, a=60, b=60), {"a": 1, "b": 1}, 300, seed=seed
        )
        return [row.doc_id for row in select_mixed_documents(mixture_df).collect()]

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert (
        get_doc_order(spark, 0)
        == get_doc_order(other_session, 0)
        != get_doc_order(spark, 1)
    )


def test_query_includes_every_document(spark):
    segments = queries.source_mixture(spark, support.get_sample_data_dir()).collect()
    docs_df = read_corpus(spark, support.get_sample_data_dir(), "documents")
    assert_fair(get_source_order(segments), dict(size_weights(docs_df).collect()))
    assert all(row.selected for row in segments)
    assert sorted(row.doc_id for row in segments if row.start == 0) == sorted(
        support.collect_by_id(docs_df)
    )


def test_many_small_sources_do_not_starve_large_sources(spark):
    small_sources = {f"small {i}": 1 for i in range(2000)}
    sizes = {
        "hot": 2000,
        **{f"medium {i}": 100 for i in range(20)},
        None: 3,
        **small_sources,
    }
    docs_df = create_df(
        spark, SCHEMA, [(0, source, "x" * (size - 1)) for source, size in sizes.items()]
    )
    segments = mix_sources(docs_df, block_chars=1).collect()
    assert Counter(get_source_order(segments)) == sizes
    assert all(row.release <= row.slot < row.deadline for row in segments)


def test_documents_are_dropped_only_when_budget_is_exceeded(spark):
    rows = [
        (doc_id, "rare" if doc_id < 10 else "common", "x" * 9) for doc_id in range(100)
    ]
    mixture_df = mix_sources(
        create_df(spark, SCHEMA, rows), {"rare": 1, "common": 1}, block_chars=10
    )
    assert select_mixed_documents(mixture_df).count() == 100
    assert [row.source for row in select_mixed_documents(mixture_df, 12).collect()] == [
        "common",
        "rare",
    ] * 6


def test_handles_nulls_duplicate_rows_missing_sources_and_conflicting_columns(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, ""),
        (3, "unnamed", ""),
        (4, "off", ""),
    ]
    docs_df = support.with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "SLOT", "queue", "size"
    )
    segments = mix_sources(
        docs_df, {"a": 1, None: 1, "off": 0, "absent": 5}, block_chars=1
    ).collect()
    assert sorted(row.slot for row in segments if row.source == "a") == [0, 2]
    assert sorted(row.slot for row in segments if row.source in (None, "unnamed")) == [
        1,
        3,
    ]
    assert [
        (row.doc_id, row.slot, row.queue) for row in segments if not row.selected
    ] == [(4, None, "mine")]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, SCHEMA, [])
    assert mix_sources(docs_df).collect() == []
