"""Encode full texts to token ids using a byte-level BPE tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from anaquel.llm.arrays import (
    Batches,
    to_binary_column,
    get_column_bytes,
    lengths_to_offsets,
    slice_batches_by_bytes,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Larger batches deduplicate more segments, but need about four times the batch size in memory.
_BYTES_PER_BATCH = 40 * 2**20
_WORDS_PER_CALL = 200

# UTF-8 lead bytes covering all whitespace: ASCII up to and including the space, plus four multi-byte lead bytes.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors, and the EOS id appended to every document."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = EOS_TOKEN_ID
    ) -> "Vocabulary":
        """Load the tokenizer file at `path`, by default `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``."""
        text = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        definition = json.loads(text)
        pre_tokenizer = definition["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
        )
        added_tokens = definition["added_tokens"]
        consumes_whitespace = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        if (
            not is_supported
            or consumes_whitespace
            or any(definition[step] for step in ("normalizer", "truncation", "padding"))
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that keeps every byte of a text"
            )
        ids = [
            *definition["model"]["vocab"].values(),
            *(token["id"] for token in added_tokens),
            end_id,
        ]
        return cls(spark.sparkContext.broadcast(text), max(ids) + 1, end_id)


class Encoder:
    """Produces the same ids as running the tokenizer on each full text, several times faster.

    A token always starts at a space followed by non-whitespace, and at a punctuation mark or line feed that follows
    a letter. Texts are split into segments at these boundaries, each distinct segment is encoded once, and its ids
    are reused for every occurrence.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition.value)
        self.end_id = vocabulary.end_id
        token_to_id = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(vocabulary.size, np.int32)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self.may_follow_cut = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
        self.ends_word = np.isin(
            np.arange(256), list(f"{string.punctuation}\n".encode())
        )
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            content = token.content.encode()
            self.token_bytes[token_id] = len(content)
            self.may_follow_cut[content[0]] = self.ends_word[list(content)] = False

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield slices of `batches`, each with its concatenated token ids (every ``text`` followed by the EOS id)
        and the number of ids per text."""
        for batch in slice_batches_by_bytes(batches, _BYTES_PER_BATCH):
            chunks = list(slice_batches_by_bytes([batch]))
            segments, text_ends = zip(*(self._cut(chunk["text"]) for chunk in chunks))
            dict_encoded = (
                pa.chunked_array(segments).dictionary_encode().combine_chunks()
            )
            ids, offsets = self._encode_each(dict_encoded.dictionary)
            id_lookup = pa.ListArray.from_arrays(
                np.append(offsets, len(ids) + 1), np.append(ids, np.uint32(self.end_id))
            )
            indices_by_chunk = np.split(
                dict_encoded.indices.to_numpy(),
                lengths_to_offsets([len(array) for array in segments])[1:-1],
            )
            for chunk, indices, ends in zip(chunks, indices_by_chunk, text_ends):
                encoded = id_lookup.take(np.insert(indices, ends, len(id_lookup) - 1))
                id_ends = encoded.offsets.to_numpy()[ends + np.arange(1, len(ends) + 1)]
                yield chunk, encoded.values.to_numpy(), np.diff(
                    id_ends, prepend=0
                ).astype(np.int64)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` into segments and return them with the cumulative segment count at the end of each text."""
        data, text_offsets = get_column_bytes(texts)
        is_boundary = self._cuts_at_spaces(data)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != 0x20)) + 1
        )
        is_boundary[word_ends] = self.ends_word[data[word_ends]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_column(data, boundaries), np.searchsorted(
            boundaries, text_offsets[1:]
        )

    def _cuts_at_spaces(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self.may_follow_cut[data[spaces + 1]]
        return is_boundary

    def _encode_each(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-segment offsets. A segment that starts at a space boundary is encoded in the
        same tokenizer call as the previous one."""
        data, offsets = get_column_bytes(segments)
        joins_previous = self._cuts_at_spaces(data)[offsets] & (
            np.diff(offsets, append=offsets[-1]) > 1
        )
        joins_previous[::_WORDS_PER_CALL] = False
        inputs = (
            to_binary_column(data, offsets[~joins_previous])
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in inputs
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
