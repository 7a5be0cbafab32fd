"""Tests for Arrow batch sizes and memory use in Python workers. All input files are synthetic."""

import gc
import io
import tracemalloc

import pyarrow as pa
import pytest

from feedmill import layouts
from feedmill.loader import Loader
from feedmill.operators.records import read_validated_rows
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources import binary
from feedmill.sources.sheets import read_sheets
from feedmill.sources.tables import empty_table
from tests import made_up
from tests.frames import create_df

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    return spark.newSession()


def create_files_df(session, layout):
    return session.range(400, numPartitions=1).selectExpr(
        "id AS file_id",
        "binary(repeat('x', 100000)) AS payload",
        f"'{layout.name}' AS primary_model",
        "1 AS feed_no",
        "',' AS field_sep",
        "string(NULL) AS quote_mark",
        "array('latin-1') AS encodings",
    )


def measure_max_batch_size(session):
    def measure_batches(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    sizes_df = create_files_df(session, layouts.BOOKS).mapInArrow(
        measure_batches, "size BIGINT"
    )
    return max(row.size for row in sizes_df.collect())


def test_unpack_files_limits_batch_size(session):
    binary.unpack_files(create_files_df(session, layouts.BOOKS), "''")
    assert measure_max_batch_size(session) < 2 * binary.CHUNK_BYTES


def test_unpack_files_preserves_session_batch_size_limit(session):
    session.conf.set(MAX_BATCH_BYTES_CONF, "1m")
    binary.unpack_files(create_files_df(session, layouts.BOOKS), "''")
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "1m"


def test_row_validation_for_all_layouts_limits_batch_size(session):
    read_validated_rows(create_files_df(session, layouts.BOOKS), layouts.ALL_LAYOUTS)
    assert measure_max_batch_size(session) < 2 * binary.CHUNK_BYTES


def test_loader_open_limits_batch_size(session, stage, tmp_path):
    store = DocumentStore(
        Warehouse(session, str(tmp_path)), empty_table(session, "stored_docs")
    )
    markets_df = create_df(session, "markets", [made_up.market(1, "jpcar")])
    files_df = create_df(
        session,
        "feed_files",
        [made_up.make_landed_file(1, "feed_a.csv", "h,h\nmake,a", 0)],
    )
    Loader(store, markets_df, layouts.SINGLE_FILE_LAYOUTS).open(files_df, stage)
    assert measure_max_batch_size(session) < 2 * binary.CHUNK_BYTES


def test_text_transcoding_limits_batch_size(session):
    read_sheets(create_files_df(session, layouts.AUTOMOBILE), [layouts.AUTOMOBILE])
    assert measure_max_batch_size(session) < 2 * binary.CHUNK_BYTES


def test_decode_payload_uses_minimal_memory_for_null_payloads(monkeypatch):
    monkeypatch.setattr(binary.F, "arrow_udf", lambda _: lambda func: func)
    payloads = pa.array([b"\xe9", b"", *[None] * 10_000])
    encodings = pa.array([["utf-8", "latin-1"]] * len(payloads))
    binary.decode_payload(payloads[:1], encodings[:1])
    tracemalloc.start()
    try:
        decoded = binary.decode_payload(payloads, encodings)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded.to_pylist() == [
        {"encoding": "latin-1", "text": "é"},
        *[None] * 10_001,
    ]
    assert peak_bytes < 16 * len(payloads)


def test_reading_small_workbook_leaves_no_reference_cycles():
    payload = made_up.build_workbook([["head"], ["cell"]])
    gc.collect()
    gc.disable()
    try:
        sheets = list(map(list, binary.open_workbook(io.BytesIO(payload))))
        unreachable_count = gc.collect(0)
    finally:
        gc.enable()
    assert sheets == [[(True, ["head"]), (False, ["cell"])]]
    assert unreachable_count == 0
