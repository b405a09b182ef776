"""Tokenize text into subword ids using a published byte-level BPE vocabulary."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from motorbook.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from motorbook.llm.word_pass import WordStep, map_words

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# BPE merging is quadratic in pre-token length, so very long words are encoded in chunks.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


@dataclass(frozen=True)
class Vocabulary:
    """A subword-to-id mapping, plus an end-of-text id (`end`) that also marks the start of the next text."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tiktoken rank file, by default from the `TOKENIZER_DIR` directory. Executors don't need the file."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(subword): int(rank)
                for subword, rank in map(bytes.split, lines)
            }
        )

    @property
    def end(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.end)

    def word_openers(self) -> np.ndarray:
        """Return a boolean mask of the ids that start a word."""
        is_word_start = np.zeros(self.end + 1, bool)
        is_word_start[
            [rank for subword, rank in self.ranks.items() if subword.startswith(b" ")]
        ] = True
        return is_word_start


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and `ids`: its subword ids followed by `end`, packed as `vocabulary.id_type`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each word is encoded with one leading space.
    """
    return map_words(docs, build_tokenize_step(docs.sparkSession, vocabulary))


def build_tokenize_step(spark: SparkSession, vocabulary: Vocabulary) -> WordStep:
    """Build the `WordStep` for `tokenize`, so it can run with other steps in a single pass."""
    broadcast_ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    return WordStep("ids binary", lambda: _Encoder(Vocabulary(broadcast_ranks.value)))


class _Encoder:
    """Encodes each distinct word in a chunk once, using a single tiktoken call."""

    def __init__(self, vocabulary: Vocabulary):
        # With no special tokens defined, tiktoken searches for one at every byte. A newline never occurs in a word.
        encoding_kwargs = {
            "mergeable_ranks": vocabulary.ranks,
            "special_tokens": {"\n": vocabulary.end},
        }
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_PRETOKENIZE_PATTERN, **encoding_kwargs
        )
        self._opens_word = vocabulary.word_openers()
        self._end = vocabulary.end
        self._id_type = vocabulary.id_type

    def __call__(self, words: TokenizedTexts) -> dict[str, pa.Array]:
        subword_ids = self._encoding.encode_to_numpy(
            _join_with_leading_spaces(words.vocabulary)
        ).astype(self._id_type)
        starts = np.flatnonzero(self._opens_word[subword_ids])
        lengths = np.diff(starts, append=len(subword_ids))[words.ids]
        text_offsets = lengths_to_offsets(lengths)[lengths_to_offsets(words.per_text)]
        ids = np.insert(
            subword_ids[concat_ranges(starts[words.ids], lengths)],
            text_offsets[1:],
            self._end,
        )
        return {
            "ids": to_binary_array(ids, text_offsets + np.arange(len(text_offsets)))
        }


def _join_with_leading_spaces(words: pa.Array) -> str:
    words = pa.concat_arrays([pa.array([""]), words.cast(pa.string())])
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
        0
    ].as_py()
