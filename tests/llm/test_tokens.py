import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from anaquel.llm.tokens import Encoder, Vocabulary

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "\x00",
]
TEXT_FRAGMENTS += [
    "a",
    "the",
    "'s",
    "'",
    "é",
    "日本",
    "😀",
    "12",
    "!?",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_full_text_tokenization(encoder, ids_of, texts):
    ((_, token_ids, token_counts),) = encoder.encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in ids_of(text)
    ]
    assert token_counts.tolist() == [len(ids_of(text)) for text in texts]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
