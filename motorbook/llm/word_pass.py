"""Run several word-level computations in a single pass over a corpus, tokenizing it only once."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from motorbook.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    split_words,
    iter_text_chunks,
)
from motorbook.llm.corpus import select_texts


class WordStep(NamedTuple):
    """A computation run by `map_words`.

    `start` is called once per task and returns a function that maps tokenized texts to the columns in `schema`.
    """

    schema: str
    start: Callable[[], Callable[[TokenizedTexts], dict]]


def map_words(docs: DataFrame, *steps: WordStep) -> DataFrame:
    """Return `doc_id` and every step's columns for each row. Text is ASCII-lowercased and split on ASCII whitespace."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transforms = [step.start() for step in steps]
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            words = split_words(pc.ascii_lower(chunk["text"]))
            columns = {"doc_id": chunk["doc_id"]}
            for transform in transforms:
                columns |= transform(words)
            yield pa.record_batch(columns)

    return select_texts(docs).mapInArrow(
        process_partition, ", ".join(["doc_id long", *[step.schema for step in steps]])
    )
