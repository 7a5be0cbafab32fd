import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from feedmill.llm import queries
from feedmill.llm.corpus import read_corpus
from feedmill.llm.rans import PRECISION, RansCoder, normalize_frequencies
from feedmill.llm.token_files import read_token_files, write_token_files
from feedmill.llm.tokens import tokenizer_file
from tests.llm import support
from tests.llm.support import documents, create_df, prose


def write(docs, output_dir, end_id=0):
    write_token_files(
        docs, str(output_dir), tokenizer_file("byte_bpe_50k.json"), end_id, 500
    )


def reference_documents(rows, end_id=0):
    """Return `(doc_id, start, n_tokens, ids_crc32, ids)` per `(doc_id, text)` row, in order."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    token_ids = [[*encoding.ids, end_id] for encoding in encoded]
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40), max_size=200),
    st.integers(1, 9),
    st.integers(0, 10**14),
)
def test_rans_round_trip_with_skewed_frequencies(symbols, lanes, skew_count):
    symbols = np.array(symbols, np.uint16)
    counts = np.bincount(symbols, minlength=41)
    counts[7] += skew_count
    frequencies = normalize_frequencies(counts)
    assert frequencies.sum() == 2 ** PRECISION and frequencies[counts > 0].all()
    coder = RansCoder(frequencies)
    assert (
        coder.decode(*coder.encode(symbols, lanes), len(symbols)).tolist()
        == symbols.tolist()
    )


def test_encoded_size_is_within_one_percent_of_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 200_000) % 5000
    counts = np.bincount(symbols)
    states, words = RansCoder(normalize_frequencies(counts)).encode(symbols, 32)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    assert entropy < 8 * (states.nbytes + words.nbytes) < 1.01 * entropy


def test_token_file_index_matches_reference_tokenizer(spark, tmp_path):
    docs = read_corpus(spark, support.get_sample_data_dir(), "documents").select(
        "doc_id", "text"
    )
    index_df = queries.token_file_index(
        spark, support.get_sample_data_dir(), str(tmp_path / "tokens")
    )
    assert sorted(index_df.collect()) == [
        row[:4] for row in reference_documents(sorted(docs.collect()))
    ]


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, end_id):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    output_dir = tmp_path / "token files"
    texts = [
        *support.EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 150)) for _ in range(80)),
    ]
    rows = [(None, "first"), (-(2**63), "low"), (-1, "twice"), (-1, "twice")]
    rows += [(i * 10**16, text) for i, text in enumerate(texts)]
    docs = create_df(session, "doc_id BIGINT, text STRING", rng.sample(rows, len(rows)))
    write(
        support.with_conflicting_columns(docs, "position", "ids", "tie"),
        output_dir,
        end_id,
    )
    actual = read_token_files(session, str(output_dir)).orderBy("start").collect()
    assert actual == reference_documents(rows, end_id)
    checkpoints = sorted(session.read.parquet(f"{output_dir}/checkpoints").collect())
    starts = accumulate((block.n_tokens for block in checkpoints[:-1]), initial=0)
    assert [block.start for block in checkpoints] == list(starts)
    files = list(output_dir.glob("blocks/*"))
    assert 1 < len(files) < len(checkpoints)
    assert sum(file.stat().st_size for file in files) == sum(
        block.bytes for block in checkpoints
    )


@pytest.mark.parametrize("pattern", ["blocks/*.rans", "frequencies.bin"])
def test_corrupt_file_fails_checksum(spark, tmp_path, pattern):
    write(documents(spark, [prose(random.Random(0), 300)]), tmp_path / "tokens")
    (file,) = (tmp_path / "tokens").glob(pattern)
    # Simulate corruption by flipping one bit.
    content = bytearray(file.read_bytes())
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path / "tokens")).collect()


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write(documents(spark, []), tmp_path / "tokens")
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    with pytest.raises(FileExistsError):
        write(documents(spark, ["text"]), tmp_path / "tokens")
