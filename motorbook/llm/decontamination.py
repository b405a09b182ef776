"""Find benchmark items inside documents by greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A *tile* is a contiguous word sequence shared by an item and a document. Tiles are marked longest first and never
overlap on either side. Tile order is ignored, so an item is found even if its sentences are reordered or interrupted.

Every tile starts with a *seed*, an n-gram of the minimum tile length. Each task joins its documents' seeds to an index
of benchmark seeds. Seed coverage is an upper bound on tile coverage, so only pairs with enough seed coverage are tiled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from motorbook.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
    iter_text_chunks,
)
from motorbook.llm.corpus import select_texts, text_or_empty, exclude_documents
from motorbook.operators.frames import union_all
from motorbook.operators.ordered import with_position

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "text_start", "words")]
)
_MATCH_TYPE = pa.struct(
    [
        ("coverage", pa.float64()),
        ("item_id", pa.int64()),
        ("tiles", pa.list_(_TILE_TYPE)),
    ]
)
_MATCHES_SCHEMA = from_arrow_schema(
    pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
)


class Tile(NamedTuple):
    item_start: int
    text_start: int
    words: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compare the full text of each document with all benchmark items (`item_id`, `text`).

    Words are lowercased alphanumeric sequences. An item matches if tiles cover at least `min_coverage` of its words.
    The result has `doc_id`, `contaminated`, the best match's `item_id` (highest id on ties) and `coverage` (0 if there
    is no match), and all `matches` with their tiles, whose offsets and lengths are in words.

    The benchmark is broadcast in blocks of `block_bytes` plus at most one item, and documents are scanned once per
    block. Documents and items whose text is null or shorter than `min_tile_words` never match. Items are deduplicated.
    Rows with the same `doc_id`, including null, are merged into one row with all their matches. Other columns are
    ignored. An empty benchmark marks all documents as clean, and an empty corpus returns an empty result.
    """
    if min_tile_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs at least one word, and the coverage must be above 0 and at most 1."
        )
    scan = partial(_scan, seed_words=min_tile_words, min_coverage=min_coverage)
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    block_matches = union_all(
        select_texts(docs).mapInArrow(partial(scan, items=items), _MATCHES_SCHEMA)
        for items in blocks
    )
    matches = F.sort_array(F.collect_set("match"), asc=False).alias("matches")
    doc_matches = (
        block_matches.select("doc_id", F.explode_outer("matches").alias("match"))
        .groupBy("doc_id")
        .agg(matches)
    )
    best_match = F.get("matches", 0)
    return doc_matches.select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        "matches",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that have a null id or are flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).where("contaminated")
    )


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_words: int) -> list[Tile]:
    """Greedily tile two arrays of word ids, breaking length ties by earliest position in the item, then in the text."""
    # Marked words are overwritten with sentinel values that match nothing in the other array.
    item = item.astype(np.int64)
    text = text.astype(np.int64)
    tiles = []
    search_length = min(len(item), len(text))
    while search_length >= min_words:
        matches = list(_find_maximal_matches(item, text, search_length))
        max_length = max((match.words for match in matches), default=0)
        for tile in sorted(match for match in matches if match.words == max_length):
            item_span = item[tile.item_start :][:max_length]
            text_span = text[tile.text_start :][:max_length]
            if min(item_span[0], item_span[-1], text_span[0], text_span[-1]) >= 0:
                item_span[:], text_span[:] = -2, -1
                tiles.append(tile)
        if not matches:
            search_length = (
                max(search_length // 2, min_words) if search_length > min_words else 0
            )
    return tiles


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least `search_length` unmarked words that cannot be extended in either direction."""
    item_positions, item_hashes = _hash_unmarked_ngrams(item, search_length)
    text_positions, text_hashes = _hash_unmarked_ngrams(text, search_length)
    # Index positions by hash and preceding word, so that suffixes of longer matches can be skipped in bulk.
    ngram_index = defaultdict(lambda: defaultdict(list))
    for item_start, ngram_hash in zip(item_positions.tolist(), item_hashes.tolist()):
        ngram_index[ngram_hash][item[item_start - 1] if item_start else -2].append(
            item_start
        )
    for text_start, ngram_hash in zip(text_positions.tolist(), text_hashes.tolist()):
        for prev_word, item_starts in ngram_index.get(ngram_hash, {}).items():
            for item_start in (
                () if text_start and prev_word == text[text_start - 1] else item_starts
            ):
                max_length = min(len(item) - item_start, len(text) - text_start)
                match_length = int(
                    np.append(
                        item[item_start : item_start + max_length]
                        != text[text_start : text_start + max_length],
                        True,
                    ).argmax()
                )
                if match_length >= search_length:
                    yield Tile(item_start, text_start, match_length)


def _hash_unmarked_ngrams(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and Karp-Rabin hash of every n-gram of `size` non-negative ids."""
    marked_counts = lengths_to_offsets(ids < 0)
    positions = np.flatnonzero(
        marked_counts[size:] == marked_counts[: max(len(marked_counts) - size, 0)]
    )
    # Compute the rolling hash as a difference of prefix sums. The base is odd, so it is invertible modulo 2 ** 64.
    powers, inverses = (
        np.full(len(ids), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(int(_HASH_BASE), -1, 1 << 64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(ids.astype(np.uint64) * powers)]
    )
    return (
        positions,
        (prefix_sums[positions + size] - prefix_sums[positions]) * inverses[positions],
    )


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    )


def _hash_seed_ngrams(
    ids: np.ndarray, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    positions, hashes = _hash_unmarked_ngrams(ids, size)
    in_same_text = rows[positions] == rows[positions + size - 1]
    return positions[in_same_text], hashes[in_same_text]


class _SeedIndex:
    """Inverted index of the seed n-grams in a block of benchmark items, keyed by hash."""

    def __init__(self, items: pa.Table, seed_words: int):
        self.item_ids = items["item_id"].to_pylist()
        self.seed_words = seed_words
        self.words = _normalize_and_tokenize(items["text"].combine_chunks())
        self.offsets = lengths_to_offsets(self.words.per_text)
        positions, hashes = _hash_seed_ngrams(
            self.words.ids, self.words.rows, seed_words
        )
        self.hashes, seeds, self.counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self.places, self.firsts = positions[np.argsort(seeds)], lengths_to_offsets(
            self.counts
        )
        self.seed_at = np.full(len(self.words.ids), -1)
        self.seed_at[positions] = seeds

    def matches(self, texts: pa.Array, min_coverage: float) -> list[list[tuple]]:
        words = _normalize_and_tokenize(texts)
        ids = (
            pc.index_in(words.vocabulary, value_set=self.words.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        positions, hashes = _hash_seed_ngrams(ids, words.rows, self.seed_words)
        seeds = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(seeds < len(self.hashes))
        hits = hits[self.hashes[seeds[hits]] == hashes[hits]]
        hits = hits[np.lexsort([seeds[hits], words.rows[positions[hits]]])]
        rows = words.rows[positions[hits]]
        offsets = lengths_to_offsets(words.per_text)

        matches_by_row = [[] for _ in range(len(texts))]
        run_starts = find_run_starts(rows)
        for row, row_hits in zip(rows[run_starts], np.split(hits, run_starts[1:])):
            text = ids[offsets[row] : offsets[row + 1]]
            row_seeds = seeds[row_hits]
            row_positions = positions[row_hits] - offsets[row]
            for item_index in self._candidates(np.unique(row_seeds), min_coverage):
                tiles = self._tile(item_index, text, row_seeds, row_positions)
                coverage = (
                    sum(tile.words for tile in tiles) / self.words.per_text[item_index]
                )
                if coverage >= min_coverage:
                    matches_by_row[row].append(
                        (coverage, self.item_ids[item_index], tiles)
                    )
        return matches_by_row

    def _tile(
        self,
        item_index: int,
        text: np.ndarray,
        sorted_seeds: np.ndarray,
        positions: np.ndarray,
    ) -> list[Tile]:
        """Tile an item against only the text spans covered by its seeds, so the rest of a long text adds no cost."""
        item_slice = slice(self.offsets[item_index], self.offsets[item_index + 1])
        starts, ends = (
            np.searchsorted(sorted_seeds, np.unique(self.seed_at[item_slice]), side)
            for side in ("left", "right")
        )
        covered = np.unique(
            positions[concat_ranges(starts, ends - starts), None]
            + np.arange(self.seed_words)
        )
        covered = np.insert(covered, np.flatnonzero(np.diff(covered) > 1) + 1, -1)
        tiles = find_greedy_tiles(
            self.words.ids[item_slice],
            np.where(covered < 0, -1, text[covered]),
            self.seed_words,
        )
        return [
            tile._replace(text_start=int(covered[tile.text_start])) for tile in tiles
        ]

    def _candidates(self, seeds: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return the indices of items for which these seeds cover at least `min_coverage` of the words."""
        positions = np.sort(
            self.places[concat_ranges(self.firsts[seeds], self.counts[seeds])]
        )
        items = self.words.rows[positions]
        run_starts = find_run_starts(items)
        covered_counts = np.add.reduceat(
            np.diff(positions, append=self.offsets[-1]).clip(max=self.seed_words),
            run_starts,
        )
        return items[run_starts][
            covered_counts / self.words.per_text[items[run_starts]] >= min_coverage
        ]


def _scan(
    batches: Iterable[pa.RecordBatch],
    items: Broadcast,
    seed_words: int,
    min_coverage: float,
) -> Iterator[pa.RecordBatch]:
    index = _SeedIndex(items.value, seed_words)
    for chunk in iter_text_chunks(batches):
        matches = pa.array(
            index.matches(chunk["text"], min_coverage), pa.list_(_MATCH_TYPE)
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "matches": matches})


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Deduplicate the benchmark and broadcast it in blocks of `block_bytes` plus at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    items = items.withColumn("bytes", F.octet_length("text") + 8)
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    blocks = [items]
    if total_bytes > block_bytes:
        items_with_position = with_position(
            items, [], ["item_id", "text"], weight="bytes"
        )
        block_id = F.floor((F.col("position") - 1) / block_bytes)
        blocks = [
            items_with_position.where(block_id == block)
            for block in range(-(-total_bytes // block_bytes))
        ]
    for block in blocks:
        yield benchmark.sparkSession.sparkContext.broadcast(
            block.select("item_id", "text").toArrow()
        )
