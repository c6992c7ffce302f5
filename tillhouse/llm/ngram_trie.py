"""One shard of an Elias-Fano encoded n-gram trie, following Pibiri and Venturini (2017).

Level `k` stores the k-gram nodes in sorted order: monotone pointers from each context to its first
child, the children's word ids, and one byte each for a probability and a back-off weight. Each
sibling range is offset by the last value before it, which makes the whole level monotone. A word is
then looked up with a successor search relative to its context.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from tillhouse.llm import elias_fano
from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from tillhouse.llm.elias_fano import EliasFano

# Code `c` is `10 ** (-_LOG10_RANGE * (c / 254) ** 2)`, most precise near one. Code 255 is zero.
_LOG10_RANGE = 14
_ONE, _ZERO = 0, 255
DEQUANTISED = np.append(10 ** (-_LOG10_RANGE * (np.arange(255) / 254) ** 2), 0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = 254 * np.sqrt(np.abs(np.log10(probabilities)) / _LOG10_RANGE)
    return np.minimum(np.rint(codes), 254).astype(np.uint8)


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    priors: Sequence[float],
) -> bytes:
    """Serialise a shard from distinct sorted n-grams (one per column of `ngrams`) and their counts.

    N-grams truncated by the end of a text are zero-padded. All n-grams with the same first two
    words must be in the same shard, so only first-word counts have to be supplied separately. With
    `prior` as the level's entry in `priors`, a node stores `count / (context count + prior)`. As a
    context, it also stores the back-off weight `prior / (total child count + prior)`.
    """
    sections: list[bytes | np.ndarray] = []
    context_ids, n_contexts = np.zeros(len(counts), np.int64), 1
    for level in range(len(ngrams)):
        if not (has_word := ngrams[level] > 0).all():
            ngrams, counts, context_ids = (
                x[..., has_word] for x in (ngrams, counts, context_ids)
            )
        runs = run_offsets(context_ids, ngrams[level])
        parents = context_ids[runs[:-1]]
        word_ids = ngrams[level][runs[:-1]]
        pointers = lengths_to_offsets(np.bincount(parents, minlength=n_contexts))
        last_word_ids = np.append(0, word_ids)[pointers[1:]] * (np.diff(pointers) > 0)
        shifted_ids = np.append(
            0, word_ids + lengths_to_offsets(last_word_ids)[parents]
        )

        node_counts = np.diff(lengths_to_offsets(counts)[runs])
        probabilities = backoffs = b""
        if level == 1:
            probabilities = quantise(
                node_counts / (first_word_counts[runs[:-1]] + priors[0])
            )
        elif level > 1:
            totals = np.bincount(parents, node_counts, n_contexts) + priors[level - 1]
            probabilities = quantise(node_counts / totals[parents])
            backoffs = quantise(priors[level - 1] / totals)
        sections += [
            *map(elias_fano.encode, (pointers, shifted_ids)),
            probabilities,
            backoffs,
        ]
        context_ids, n_contexts = offsets_to_row_indices(runs), len(parents)
    header = np.array([len(sections), *map(len, sections)], "<i8")
    return b"".join([header, *sections])


@dataclass(frozen=True)
class _TrieLevel:
    """One trie level. Node `i` is `words[i + 1]` (after a leading 0); back-offs are per context."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def find(self, context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return each (context, word) pair's node, or -1. Adjacent duplicates are searched once."""
        pair_runs = run_offsets(context_ids, word_ids)
        context_ids = context_ids[pair_runs[:-1]]
        word_ids = word_ids[pair_runs[:-1]]
        context_runs = run_offsets(context_ids)
        parents = context_ids[context_runs[:-1]]
        run_ids = offsets_to_row_indices(context_runs)
        begin = self.pointers[parents]
        end = self.pointers[parents + 1]
        index, is_equal = self.words.successor(self.words[begin][run_ids] + word_ids)
        found = is_equal & (word_ids > 0) & (index <= end[run_ids])
        return np.repeat(np.where(found, index - 1, -1), np.diff(pair_runs))


class NgramTrie:
    """A view over the output of `build_trie`. Levels of a memory-mapped buffer are not copied."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        header_end = 8 + 8 * int(data[:8].view("<i8")[0])
        sections = np.split(
            data[header_end:], data[8:header_end].view("<i8").cumsum()[:-1]
        )
        self._levels = [
            _TrieLevel(EliasFano(pointers), EliasFano(words), probabilities, backoffs)
            for pointers, words, probabilities, backoffs in batched(sections, 4)
        ]

    def lookup(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the quantised codes along each n-gram's path. Sorted input is fastest.

        Each row holds the probability of the first bigram, then the context's back-off weight and
        the word's probability for each further word. Unseen entries get probability zero and
        back-off weight one.
        """
        codes = np.full((ngrams.shape[1], 2 * len(ngrams) - 3), _ZERO, np.uint8)
        codes[:, 1::2] = _ONE
        rows = np.arange(ngrams.shape[1])
        nodes = np.zeros_like(rows)
        for depth, level in enumerate(self._levels):
            if depth > 1:
                codes[rows, 2 * depth - 3] = level.backoffs[nodes]
            nodes = level.find(nodes, ngrams[depth][rows])
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            if depth > 0:
                codes[rows, 2 * depth - 2] = level.probabilities[nodes]
        return codes
