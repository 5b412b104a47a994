"""Subword segmentation lattice, with sampling of segmentations without replacement."""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# End-of-word sentinel. This byte never occurs in valid UTF-8, so no piece contains it.
_WORD_END = 0xFF
# Number of path steps whose alternative edges are perturbed in one chunk.
_STEPS_PER_LOOK = 32
_OUT_OF_BOUNDS = -1
# Texts are sampled in groups of about this many bytes, so that they fit in the CPU cache.
_BYTES_PER_WALK = 2**17


class PieceTrie:
    """Byte-level trie that finds the vocabulary pieces starting at each offset of a text."""

    def __init__(self, pieces: dict[bytes, int], byte_ids: Sequence[int]) -> None:
        self._byte_ids = np.array(byte_ids, np.int32)
        # State 0 is the dead state and state 1 is the root. Inner states are numbered before leaves.
        inner = dict.fromkeys(piece[:n] for piece in pieces for n in range(len(piece)))
        states = {
            prefix: n for n, prefix in enumerate({b"": None} | inner | pieces, start=1)
        }
        self._moves = np.array(
            [(states[p[:-1]], p[-1], n) for p, n in states.items() if p]
        ).T
        self._n_inner = len(inner) + 1
        self._piece_ids = np.array(
            [-1, *(pieces.get(prefix, -1) for prefix in states)], np.int32
        )
        self._table = None
        # Whether each byte pair can occur inside a single piece or UTF-8 character.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for pair in {prefix[-2:] for prefix in states if len(prefix) > 1}:
            self._joinable[tuple(pair)] = True

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets where every segmentation splits, including the end."""
        starts = np.ones(len(data) + 1, bool)
        starts[1:-1] = ~self._joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return starts

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every match, sorted by start, then longest first.

        Characters that are not in the vocabulary also match as byte fallback pieces.
        """
        if self._table is None:
            self._table = np.zeros((self._n_inner, 256), np.int32)
            self._table[self._moves[0], self._moves[1]] = self._moves[2]
        is_char_start = data >> 6 != 2
        char_starts = np.flatnonzero(is_char_start)
        widths = np.diff(char_starts, append=len(data))
        is_piece = data[char_starts] == _WORD_END
        matched = []
        active = np.arange(len(char_starts))
        states = np.ones(len(char_starts), np.int32)
        length = 0
        while len(active):
            states = self._table.take(
                states * 256 + data[length:].take(char_starts.take(active))
            )
            length += 1
            ids = self._piece_ids.take(states)
            hits = active.compress(ids >= 0)
            ids = ids.compress(ids >= 0)
            is_piece[hits.compress(widths.take(hits) == length)] = True
            matched.append(
                (char_starts.take(hits), np.full(len(hits), length, np.int16), ids)
            )
            unfinished = np.flatnonzero((states > 0) & (states < self._n_inner))
            active = active.take(unfinished)
            states = states.take(unfinished)
        fallback = np.flatnonzero(np.repeat(~is_piece, widths))
        matched.insert(
            0,
            (
                fallback,
                np.ones(len(fallback), np.int16),
                self._byte_ids[data[fallback]],
            ),
        )
        starts, lengths, ids = map(np.concatenate, zip(*reversed(matched)))
        order = np.argsort(starts, kind="stable")
        return starts.take(order), lengths.take(order), ids.take(order)


class Lattice:
    """Segmentation lattice for a batch of texts. Nodes are bytes of distinct words; edges are pieces.

    Each edge stores its probability conditional on reaching its source node. The product along a
    prefix is therefore the exact probability mass of all its completions, which makes it a perfect
    heuristic for A* search.
    """

    def __init__(
        self, texts: Sequence[bytes], trie: PieceTrie, scores: np.ndarray
    ) -> None:
        self._text_starts = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_start = trie.word_starts(data)
        is_start[self._text_starts] = True
        self._word_starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(self._word_starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._word_starts) - 1, buffers
        )
        words = words.dictionary_encode()
        ends = pc.binary_length(words.dictionary).to_numpy().cumsum()
        word_bytes = np.frombuffer(
            words.dictionary.buffers()[2] or b"", np.uint8, ends.max(initial=0)
        )
        nodes = np.insert(word_bytes, ends, _WORD_END)
        word_ends = ends + np.arange(len(ends))
        first_nodes = np.append(0, word_ends + 1)[:-1]
        self._word_nodes = first_nodes[words.indices.to_numpy()]

        self._source, self._length, self._piece = trie.matches(nodes)
        self._target = self._source + self._length
        self._stays_in_word = nodes.take(self._target) != _WORD_END
        self._degree = np.bincount(self._source, minlength=len(nodes))
        self._first_edge = np.cumsum(self._degree) - self._degree
        self._log_prob = self._condition(
            scores.take(self._piece), first_nodes, word_ends
        )
        self._cumulative = self._accumulate(np.exp(self._log_prob))

    def sample(
        self, seeds: Sequence[int], k: int
    ) -> Iterator[list[tuple[np.ndarray, float, float]]]:
        """Yield up to ``k`` distinct segmentations per text.

        Each is a tuple of piece ids, log probability and log inclusion probability.
        """
        groups = self._text_starts[:-1] // _BYTES_PER_WALK
        for text_ids in np.split(
            np.arange(len(groups)), np.flatnonzero(np.diff(groups)) + 1
        ):
            bounds = self._text_starts[text_ids[0] : text_ids[-1] + 2]
            spans = [slice(*span) for span in pairwise((bounds - bounds[0]).tolist())]
            rngs = [np.random.default_rng(seeds[text_id]) for text_id in text_ids]
            draws, walks = np.empty(spans[-1].stop), []
            for _ in range(k):
                for rng, span in zip(rngs, spans):
                    rng.random(out=draws[span])
                walks.append(self._walk(bounds[0], draws))
            for rng, span in zip(rngs, spans):
                yield self._search([walk[span] for walk in walks], rng)

    def _search(
        self, walks: Sequence[np.ndarray], rng: np.random.Generator
    ) -> list[tuple[np.ndarray, float, float]]:
        """Run A* over prefixes, keyed by the maximum perturbed log probability of their completions.

        One child of a prefix, sampled by probability, inherits the key and so remains the best
        candidate. Each pop therefore expands to the end of the text and pushes the other children
        onto the frontier, with Gumbel keys truncated at the parent's key (Kool et al., "Stochastic
        Beams and Where to Find Them", 2019). The best remaining key is the inclusion threshold.
        """
        frontier = [(-rng.gumbel(), [])]
        samples = []
        while frontier and len(samples) < len(walks):
            negated_key, prefix = heapq.heappop(frontier)
            path = self._complete(prefix, walks[len(samples)], rng)
            log_probs = np.concatenate([[0.0], self._log_prob.take(path)]).cumsum()
            n_remaining = len(walks) - len(samples)
            for key, step, edge in self._branches(
                path, log_probs, len(prefix), n_remaining, rng
            ):
                branch = [*path[:step].tolist(), edge]
                heapq.heappush(frontier, (np.logaddexp(negated_key, -key), branch))
            samples.append((self._piece.take(path), log_probs[-1]))
        threshold = -frontier[0][0] if frontier else -np.inf
        return [
            (ids, logp, _log_inclusion_probability(logp - threshold))
            for ids, logp in samples
        ]

    def _branches(
        self,
        path: np.ndarray,
        log_probs: np.ndarray,
        start: int,
        n: int,
        rng: np.random.Generator,
    ) -> list[tuple[float, int, int]]:
        """Return the perturbed log probability, step and edge of the top ``n`` branches off a path.

        All branches after the current chunk are perturbed as a single tail candidate, which is
        expanded only if it ranks in the top ``n``. Their keys are then sampled conditional on the
        tail's key being their maximum.
        """
        best, target_max = [], None
        for chunk_start in range(start, len(path), _STEPS_PER_LOOK):
            nodes = self._source.take(path[chunk_start : chunk_start + _STEPS_PER_LOOK])
            edges, counts = self._edges_of(nodes)
            chunk_end = chunk_start + len(nodes)
            steps = np.arange(chunk_start, chunk_end).repeat(counts)
            noise = rng.gumbel(size=len(edges) + 1)
            keys = log_probs.take(steps) + self._log_prob.take(edges) + noise[1:]
            keys[edges == path.take(steps)] = -np.inf
            tail_key = _log_diff_exp(log_probs[chunk_end], log_probs[-1]) + noise[0]
            branches = [
                (keys[i], int(steps[i]), int(edges[i]))
                for i in keys.argsort()[-n:].tolist()
            ]
            branches = [
                b
                for b in [*branches, (tail_key, chunk_end, _OUT_OF_BOUNDS)]
                if b[0] > -np.inf
            ]
            if branches and target_max is not None:
                sampled_max = max(branches)[0]
                branches = [
                    (_condition_gumbel_on_max(key, sampled_max, target_max), *b)
                    for key, *b in branches
                ]
            best = sorted([*best, *branches], reverse=True)
            target_max = next(
                (key for key, _, edge in best[:n] if edge == _OUT_OF_BOUNDS), None
            )
            best = [b for b in best if b[2] != _OUT_OF_BOUNDS][:n]
            if target_max is None:
                break
        return best

    def _complete(
        self, prefix: list[int], walk: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the rest of the prefix's last word, then follow ``walk``, which must be unused."""
        path = list(prefix)
        while path and self._degree[node := self._target[path[-1]]]:
            edge, draw = self._first_edge[node], rng.random()
            while self._cumulative[edge] <= draw:
                edge += 1
            path.append(edge)
        head = np.array(path, np.int64)
        tail = walk[sum(self._length.take(head).tolist()) :]
        return np.concatenate([head, tail.compress(tail >= 0)])

    def _walk(self, start: int, draws: np.ndarray) -> np.ndarray:
        """Sample a path through many words at once. Return the edge starting at each byte, or -1."""
        sampled_edges = np.full(len(draws), -1, np.int32)
        words = slice(*self._word_starts.searchsorted([start, start + len(draws)]))
        nodes = self._word_nodes[words]
        offsets = self._word_starts[words] - start
        while len(nodes):
            edges = self._first_edge.take(nodes)
            node_draws = draws.take(offsets)
            (pending,) = (self._cumulative.take(edges) <= node_draws).nonzero()
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending.compress(
                    self._cumulative.take(next_edges) <= node_draws.take(pending)
                )
            sampled_edges[offsets] = edges
            (unfinished,) = self._stays_in_word.take(edges).nonzero()
            lengths = self._length.take(edges.take(unfinished))
            nodes = nodes.take(unfinished) + lengths
            offsets = offsets.take(unfinished) + lengths
        return sampled_edges

    def _edges_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edges of ``nodes`` and the out-degree of each node."""
        counts = self._degree.take(nodes)
        shifts = (self._first_edge.take(nodes) + counts - counts.cumsum()).repeat(
            counts
        )
        return shifts + np.arange(len(shifts)), counts

    def _condition(
        self, scores: np.ndarray, starts: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Run the backward algorithm on all words at once to get conditional edge log probabilities."""
        log_beta = np.zeros(len(self._degree))
        while len(nodes):
            nodes = nodes - 1
            sources = nodes.compress(self._degree.take(nodes) > 0)
            edges, counts = self._edges_of(sources)
            source_indices = np.arange(len(sources)).repeat(counts)
            suffix_scores = scores.take(edges) + log_beta.take(self._target.take(edges))
            max_scores = np.full(len(sources), -np.inf)
            np.maximum.at(max_scores, source_indices, suffix_scores)
            weights = np.exp(suffix_scores - max_scores.take(source_indices))
            log_beta[sources] = max_scores + np.log(
                np.bincount(source_indices, weights)
            )
            nodes, starts = nodes.compress(nodes > starts), starts.compress(
                nodes > starts
            )
        return scores + log_beta.take(self._target) - log_beta.take(self._source)

    def _accumulate(self, probs: np.ndarray) -> np.ndarray:
        """Compute cumulative sums per node, so rounding is independent of the rest of the batch."""
        nodes, offset = np.flatnonzero(self._degree), 1
        probs[self._first_edge[nodes] + self._degree[nodes] - 1] = 1.0
        while len(nodes := nodes[self._degree[nodes] > offset + 1]):
            edges = self._first_edge[nodes] + offset
            probs[edges] += probs[edges - 1]
            offset += 1
        return probs


def _log_diff_exp(larger: float, smaller: float) -> float:
    return (
        larger + math.log(-math.expm1(smaller - larger))
        if larger > smaller
        else -math.inf
    )


def _condition_gumbel_on_max(
    key: float, sampled_max: float, target_max: float
) -> float:
    """Condition a Gumbel key from a set with maximum ``sampled_max`` on a maximum of ``target_max``."""
    return -np.logaddexp(-target_max, _log_diff_exp(-key, -sampled_max))


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that ``margin`` plus a Gumbel variate is positive."""
    return (
        min(margin, 0.0)
        if abs(margin) > 40
        else math.log(-math.expm1(-math.exp(margin)))
    )
