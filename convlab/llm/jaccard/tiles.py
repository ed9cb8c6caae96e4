"""Candidate pair filtering and verification within a tile, the few hundred sets a task processes at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from convlab.llm import kernels
from convlab.llm.kernels import Ragged


@dataclass(frozen=True)
class Matcher:
    """Matches sets with Jaccard similarity of at least `threshold`, prefix filtering under `orders` global orderings.

    Every ordering starts with the tokens unique to one document. These never match, so a set is represented by
    its `size` and `shared` tokens. The first ordering is the stored one, rarest first; each additional ordering
    sorts the tokens by a different hash. Already connected pairs are skipped unless `every_link` is set.
    """

    threshold: Fraction
    orders: int
    every_link: bool

    def prefix_length(
        self, size: np.ndarray | int, n_shared: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the shared-token prefix length at which similar sets must overlap under any global ordering."""
        min_overlap = -(-size * self.threshold.numerator // self.threshold.denominator)
        return n_shared - min_overlap + 1

    def links(self, tile: pa.Table) -> pa.Table:
        """Return `(high, low)` id edges between similar sets: all if `every_link`, else enough for connectivity.

        If any rows are flagged as probes (`guest`), only pairs of a probe and a non-probe row are compared.
        """
        tile = tile.sort_by(
            [("guest", "ascending"), ("oddness", "ascending")]
        ).combine_chunks()
        ids = tile["doc_id"].to_numpy()
        component_ids = ids.copy()
        edges = [np.empty((2, 0), dtype=np.int64)]
        for row, matches in self._similar(tile, component_ids):
            if self.every_link:
                edges.append(
                    np.stack(
                        [
                            np.maximum(ids[row], ids[matches]),
                            np.minimum(ids[row], ids[matches]),
                        ]
                    )
                )
            else:
                merged_ids = component_ids[np.append(matches, row)]
                component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
        high, low = np.hstack([*edges, np.stack([ids, component_ids])])
        return pa.table({"high": high[high != low], "low": low[high != low]})

    def _similar(
        self, tile: pa.Table, component_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with its similar preceding rows from other components.

        The caller may merge components by updating `component_ids` in place during iteration.
        """
        sizes = tile["size"].to_numpy()
        token_lists = tile["shared"].chunk(0)
        vocabulary, token_ids = np.unique(
            token_lists.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        sets = Ragged(
            token_ids,
            kernels.lengths_to_offsets(token_lists.value_lengths().to_numpy()),
        )
        prefixes = list(self._prefixes(sets, sizes, vocabulary))
        token_mask = np.zeros(len(vocabulary), dtype=bool)

        def count_overlaps(
            tokens: Ragged, row: int, candidates: np.ndarray
        ) -> np.ndarray:
            row_tokens = tokens.values[tokens.offsets[row] : tokens.offsets[row + 1]]
            candidate_tokens = tokens.take(candidates)
            token_mask[row_tokens] = True
            overlaps = candidate_tokens.sums(token_mask[candidate_tokens.values])
            token_mask[row_tokens] = False
            return overlaps

        n_targets = len(tile) - int(tile["guest"].to_numpy().sum())
        for row in range(n_targets if n_targets < len(tile) else 1, len(tile)):
            candidates = np.flatnonzero(
                component_ids[: min(row, n_targets)] != component_ids[row]
            )
            max_overlaps = np.minimum(sets.lengths[row], sets.lengths[candidates])
            candidates = candidates[
                self._enough(max_overlaps, sizes[row], sizes[candidates])
            ]
            for prefix in prefixes:
                candidates = candidates[count_overlaps(prefix, row, candidates) > 0]
            candidates = candidates[
                self._enough(
                    count_overlaps(sets, row, candidates), sizes[row], sizes[candidates]
                )
            ]
            if len(candidates):
                yield row, candidates

    def _prefixes(
        self, sets: Ragged, sizes: np.ndarray, vocabulary: np.ndarray
    ) -> Iterator[Ragged]:
        lengths = self.prefix_length(sizes, sets.lengths)
        yield Ragged.of((tokens[:n] for tokens, n in zip(sets, lengths)), np.int64)
        for seed in range(1, self.orders):
            rank = kernels.combine_hashes(vocabulary, seed)
            yield Ragged.of(
                (
                    tokens[np.argpartition(rank[tokens], n - 1)[:n]]
                    for tokens, n in zip(sets, lengths)
                ),
                np.int64,
            )

    def _enough(
        self, overlaps: np.ndarray, size: int, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * self.threshold.denominator
            >= (size + candidate_sizes - overlaps) * self.threshold.numerator
        )
