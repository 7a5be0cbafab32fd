"""Near-duplicate document detection using SimHash over word shingles."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from feedmill.functions.sql import columns
from feedmill.llm.batches import with_computed_columns
from feedmill.llm.corpus import DOCUMENT_KEY, TEXT, alias_passthrough_columns
from feedmill.llm.pigeonhole import hamming_edges
from feedmill.llm.storage import checkpoint_result, workspace
from feedmill.operators.clusters import find_connected_components
from feedmill.operators.lookup import join_lookup

_SEED = 42
# Maximum shingles per batch, so that the per-bit vote counts fit in 16 bits.
_MAX_VOTES = 2**16 - 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row of `docs` (`doc_id`, `text`).

    Documents are linked if their 64-bit fingerprints (see `simhash`) are within Hamming distance
    `max_distance`, and `component_id` is the minimum ID in the connected component. The search is
    exact. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null or blank text has fingerprint 0 and is linked like any other. `component_id` is null only
    if all IDs in the component are null. Duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum ID in each of the `near_duplicate_groups`, with all its columns.
    Ties are broken by a hash of the text, and then arbitrarily."""
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    representatives = grouped.filter("document = first").select("document").distinct()
    aliased_cols, restored_cols = alias_passthrough_columns(docs)
    keyed = docs.select(*aliased_cols, *columns(document=DOCUMENT_KEY)).dropDuplicates(
        ["document"]
    )
    return keyed.join(representatives, "document").select(*restored_cols)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and a text with fewer than `shingle_words` words is a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    net_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), _MAX_VOTES
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        net_votes += 2 * bits.sum(0, np.uint16).astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(net_votes > 0).tobytes(), signed=True)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `(document, fingerprint, first)`, where `first` is the group representative's key."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 63"
        )

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [simhash(text, shingle_words) for text in encoded]}

    keyed = docs.select("text", *columns(document=DOCUMENT_KEY))
    sort_key = "struct(document.doc_id IS NULL AS is_unnamed, document)"
    with workspace(docs.sparkSession) as stage:
        hashed = stage(
            with_computed_columns(
                keyed, TEXT, compute_fingerprints, "fingerprint BIGINT"
            ).drop("text")
        )
        fingerprints = stage(
            hashed.groupBy("fingerprint").agg(*columns(rank=f"min({sort_key})"))
        )
        roots = find_connected_components(
            stage(hamming_edges(fingerprints, max_distance, stage)), stage
        )
        with_roots = fingerprints.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        members = with_roots.selectExpr(
            "fingerprint", "rank", "coalesce(root, fingerprint) AS root"
        )
        representatives = members.groupBy("root").agg(
            *columns(first="min(rank).document")
        )
        groups = join_lookup(members, representatives, ["root"]).select(
            "fingerprint", "first"
        )
        return checkpoint_result(join_lookup(hashed, groups, ["fingerprint"]))
