import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm.tokens import CachingEncoder, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, prose

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*" \n\t 　́.,'-<1aZéßİΣ日", "'s", "'ll", "<|endoftext|>", " the", "  "]


@cache
def encoders(file_name):
    definition = Path(tokenizer_file(file_name)).read_text("utf-8")
    return CachingEncoder(definition, cache_bytes=4000), Tokenizer.from_str(definition)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_cached_ids_match_reference_tokenizer(file_name, texts):
    assert_same_ids(*encoders(file_name), texts)


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_handles_latin_letters_edge_case_texts_and_cache_overflow(file_name):
    letters = [f"{c} {c}{c} a{c}. {c}a," for c in map(chr, range(0x800))]
    for texts in (letters, EDGE_CASE_TEXTS[1:], [prose(random.Random(0), 3000)] * 2):
        assert_same_ids(*encoders(file_name), texts)
    assert encoders(file_name)[0].cuts_texts


def test_add_prefix_space_disables_text_splitting():
    definition = json.loads(Path(tokenizer_file(TOKENIZER_FILES[0])).read_text("utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = CachingEncoder(json.dumps(definition))
    assert not encoder.cuts_texts
    assert_same_ids(
        encoder, Tokenizer.from_str(json.dumps(definition)), ["Well, yes.", "", "a"]
    )
