"""Queries that run each operator with its production settings on a full table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.functions.sql import columns
from feedmill.llm.alignment import (
    align_tokens,
    count_links,
    groups_digest,
    with_link_scores,
)
from feedmill.llm.corpus import read_corpus
from feedmill.llm.extraction import extract_main_text, train_extractor
from feedmill.llm.labelled_pages import generate_labelled_pages
from feedmill.llm.minhash import jaccard_groups
from feedmill.llm.mixing import Weights, mix_sources
from feedmill.llm.packing import split_into_pieces, pack_pieces
from feedmill.llm.quality import assess_quality
from feedmill.llm.simhash import near_duplicate_groups
from feedmill.llm.storage import checkpoint_result, workspace
from feedmill.llm.token_files import read_token_files, write_token_files
from feedmill.llm.tokens import tokenizer_file
from feedmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from feedmill.operators.lookup import prefilter_by_key
from feedmill.sinks.folders import new_folder

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 4096

# Hold out the labels of 20% of the documents to evaluate the toxicity model.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its near-duplicate group."""
    docs = read_corpus(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a decision tree trained on the bundled labelled pages."""
    tree = train_extractor(generate_labelled_pages(spark))
    return extract_main_text(read_corpus(spark, data_dir, "pages"), tree).drop("html")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *columns(held_out=HOLDOUT_CONDITION), "score", "predicted"
    )


def source_mixture(
    spark: SparkSession, data_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Assign each document part a slot in the mixture. By default, each source is spread evenly."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, weights).drop("text")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return assess_quality(read_corpus(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "covered_fraction",
            "longest_repeat",
            "repeated_spans",
        ),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return the decoded index."""
    token_dir = out_dir or new_folder(spark)
    docs = read_corpus(spark, data_dir, "documents")
    write_token_files(docs, token_dir, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, token_dir).drop("ids")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links by
    their frequency in the corpus."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    array_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    size_cols = columns(
        **{alias: f"bigint(size({column}))" for alias, column in array_cols.items()}
    )
    with workspace(spark) as stage:
        aligned = stage(align_tokens(docs, *tokenizer_files).drop("text"))
        scored = with_link_scores(aligned, stage(count_links(aligned)))
        digest = groups_digest().alias("groups_sha256")
        return checkpoint_result(
            scored.select(
                "doc_id", *size_cols, "n_links", "n_best", "count_sum", digest
            )
        )


def jaccard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity of their three-word shingles, at a 0.85 threshold."""
    return jaccard_groups(
        read_corpus(spark, data_dir, "documents"), 3, min_jaccard=0.85
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the documents that are not held out.

    Documents with any label of 1 are the positives. Labels of 0 only affect the class prior, which
    is the toxic fraction of the labelled documents. Null labels and labels without an ID are ignored.
    """
    train_labels = labels.filter(f"NOT {HOLDOUT_CONDITION}").dropna(
        subset=["doc_id", "toxic"]
    )
    doc_labels = train_labels.groupBy("doc_id").agg(
        *columns(is_toxic="bool_or(toxic = 1)")
    )
    (prior,) = doc_labels.selectExpr("coalesce(avg(int(is_toxic)), 0D)").first()
    train_docs = docs.select("doc_id", "text").filter(f"NOT {HOLDOUT_CONDITION}")
    toxic_ids = doc_labels.filter("is_toxic").select("doc_id")
    positives = prefilter_by_key(train_docs, toxic_ids).join(
        toxic_ids, "doc_id", "left_semi"
    )
    return train_toxicity(positives, train_docs, prior)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into training sequences. Each piece has a checksum in place of its token IDs."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    pieces = split_into_pieces(docs, tokenizer, end_id=1, capacity=SEQUENCE_TOKENS)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
