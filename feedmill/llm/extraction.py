"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block as
content or boilerplate from its word count and link density, those of its neighbours, and a few
features of the surrounding markup.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from feedmill.llm.batches import sizes_to_offsets, with_computed_columns
from feedmill.llm.decision_tree import Tree, fit_tree, predict
from feedmill.llm.html_blocks import FEATURES, page_blocks


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    max_depth: int = 8,
    min_leaf: int = 4,
) -> Tree:
    """Train a decision tree on up to `max_pages` rows of `(html, main_text)`, sampled by hash.

    A block is labelled as main text if it matches a line of `main_text`. Nulls are treated as empty
    strings. If the training data has no blocks, the tree classifies everything as boilerplate.
    """
    pages = labelled_pages.select("html", "main_text").fillna("")
    features = [np.zeros((0, len(FEATURES)))]
    labels = []
    for html, main_text in pages.orderBy(xxhash64("html", "main_text")).take(max_pages):
        main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        texts, block_features = page_blocks(html)
        features.append(block_features)
        labels += [text in main_lines for text in texts]
    return fit_tree(
        np.concatenate(features), np.array(labels, bool), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add `text`, the blocks of `html` that `tree` classifies as content, and its length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A single `<br>` counts as whitespace and two end a block.
    Unclosed or truncated markup is parsed as far as possible. Null pages and pages without main
    text produce ''.

    Each page is parsed whole within its partition, without a shuffle. Duplicate rows are preserved,
    existing `text` and `n_chars` columns are replaced, and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, list[str]]:
        texts, features = zip(*map(page_blocks, htmls.to_pylist()))
        offsets = sizes_to_offsets([len(blocks) for blocks in texts])
        predictions = np.split(predict(tree, np.concatenate(features)), offsets[1:-1])
        return {
            "text": ["\n".join(compress(*page)) for page in zip(texts, predictions)]
        }

    extracted = with_computed_columns(
        pages, "coalesce(html, '')", extract_batch, "text STRING"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
