"""Per-class Huffman trees for hierarchical softmax, which predicts a subword with a few binary decisions."""

import heapq
from dataclasses import dataclass

import numpy as np

from motorbook.llm.attention import BranchDecisions, microbatch_slices
from motorbook.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class SubwordTree:
    """Huffman trees stored as flat arrays.

    Internal node n has branches 2n and 2n + 1. `paths` lists each subword's branches, indexed by `offsets`.
    """

    paths: np.ndarray
    offsets: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray, class_ids: np.ndarray) -> "SubwordTree":
        """Build one tree per class. The nodes' `log_odds` alone give each subword's relative frequency in its class."""
        paths, log_odds = [[] for _ in counts], []
        for class_id in np.unique(class_ids):
            heap = sorted(
                (float(counts[leaf]), [leaf])
                for leaf in np.flatnonzero(class_ids == class_id).tolist()
            )
            while len(heap) > 1:
                (left_weight, left), (right_weight, right) = heapq.heappop(
                    heap
                ), heapq.heappop(heap)
                for branch, leaves in enumerate([left, right], 2 * len(log_odds)):
                    for leaf in leaves:
                        paths[leaf].append(branch)
                log_odds.append(np.log(right_weight / left_weight))
                heapq.heappush(heap, (left_weight + right_weight, left + right))
        flat_paths = np.array([branch for path in paths for branch in path], np.int32)
        return cls(
            flat_paths,
            lengths_to_offsets(np.array([*map(len, paths)])),
            np.array(log_odds, np.float32),
        )

    def turns(self, ids: np.ndarray) -> list[BranchDecisions]:
        """Return the branch decisions between each subword and its class root, for each microbatch of windows."""
        return [
            self._turns(ids[batch_slice].ravel().astype(np.intp))
            for batch_slice in microbatch_slices(ids)
        ]

    def _turns(self, ids: np.ndarray) -> BranchDecisions:
        starts = self.offsets.take(ids)
        depths = self.offsets[1:].take(ids) - starts
        level_sizes = len(ids) - np.bincount(depths).cumsum()
        order = np.argsort(
            (len(level_sizes) - depths).astype(np.min_scalar_type(len(level_sizes))),
            kind="stable",
        )
        starts, level_sizes = starts.take(order), level_sizes.tolist()
        branches = np.concatenate(
            [
                self.paths[level:].take(starts[:count])
                for level, count in enumerate(level_sizes)
            ]
        )
        nodes = (branches >> 1).astype(np.intp)
        signs = (2 * (branches & 1) - 1).astype(np.float32)
        return BranchDecisions(
            order, level_sizes, nodes, signs, self.log_odds.take(nodes)
        )
