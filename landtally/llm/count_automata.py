"""Weighted acyclic automata that map word sequences to their counts.

An automaton consumes one word per arc, and a sequence's count is the weight of the arc for its last word. Sequences
therefore share the arcs of their common prefixes, and states with the same suffixes and counts are merged
(Daciuk, Mihov, Watson and Watson, 2000). Many automata are stored together and processed one depth at a time.

Sequences are passed as an *n-gram matrix* with one row per depth and one column per sequence. Its entries are indices
into an alphabet of words, padded with ``NO_STATE`` after the end of each sequence.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landtally.batches.ragged import (
    list_lengths,
    start_offsets,
    parent_indices,
    expand_ranges,
)
from landtally.llm.frames import lists_from_counts
from landtally.llm.hashing import GOLDEN_RATIO_64, mix64, run_starts
from landtally.llm.packing import pack_lists, unpack_lists

NO_STATE = -1

_SPACE = pa.scalar(b" ", pa.large_binary())
_PACKED_FIELDS = 3


class Layer(NamedTuple):
    """The arcs at one depth, sorted by source state. Each target is a state in the next layer or ``NO_STATE``."""

    sources: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``states`` and the arc index for every outgoing arc of ``states``."""
        out_degrees = np.bincount(self.sources)
        return expand_ranges(start_offsets(out_degrees)[states], out_degrees[states])


def encode_ngrams(sequences: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode lists of at most ``depth`` words into an alphabet and an n-gram matrix."""
    words = sequences.flatten().cast(pa.large_binary()).dictionary_encode()
    lengths = list_lengths(sequences)
    ngrams = np.full((depth, len(sequences)), NO_STATE, np.int32)
    sequence_idx, positions = expand_ranges(np.zeros_like(lengths), lengths)
    ngrams[positions, sequence_idx] = words.indices.to_numpy()
    return words.dictionary, ngrams


def ngrams_to_sequences(alphabet: pa.Array, ngrams: np.ndarray) -> pa.Array:
    """Decode each n-gram into a list of words."""
    is_word = ngrams != NO_STATE
    return lists_from_counts(alphabet.take(ngrams.T[is_word.T]), is_word.sum(axis=0))


def ngrams_to_phrases(alphabet: pa.Array, ngrams: np.ndarray) -> pa.Array:
    """Decode each n-gram into a space-separated phrase."""
    return pc.binary_join(ngrams_to_sequences(alphabet, ngrams), _SPACE)


def _allocate_states(continuing_arcs: np.ndarray, num_arcs: int) -> np.ndarray:
    """Return targets for ``num_arcs`` arcs: a new state for each of ``continuing_arcs``, otherwise ``NO_STATE``."""
    has_target = np.zeros(num_arcs, bool)
    has_target[continuing_arcs] = True
    return np.where(has_target, np.cumsum(has_target, dtype=np.int32) - 1, NO_STATE)


def _first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the IDs that are greater than ``NO_STATE`` and all preceding IDs."""
    return np.diff(np.maximum.accumulate(ids), prepend=NO_STATE) > 0


def _find_equivalent_states(layer: Layer, automaton_ids: np.ndarray) -> np.ndarray:
    """Map each state to the first state in the same automaton with identical arcs.

    Candidates are found by hash, then verified arc by arc to rule out collisions.
    """
    out_degrees = np.bincount(layer.sources)
    arc_offsets = start_offsets(out_degrees)
    fields = (layer.labels, layer.weights, layer.targets)
    hashes = automaton_ids[layer.sources].astype(np.uint64)
    for field in fields:
        hashes = hashes * GOLDEN_RATIO_64 + field.astype(np.uint64)
    hash_groups = (
        pa.array(np.add.reduceat(mix64(hashes), arc_offsets))
        .dictionary_encode()
        .indices.to_numpy()
    )
    canonical = np.flatnonzero(_first_occurrence_mask(hash_groups))[hash_groups]
    canonical = np.where(
        (out_degrees[canonical] == out_degrees)
        & (automaton_ids[canonical] == automaton_ids),
        canonical,
        np.arange(len(canonical)),
    )
    canonical_arcs = (
        np.arange(len(hashes)) + (arc_offsets[canonical] - arc_offsets)[layer.sources]
    )
    collisions = layer.sources[
        np.any([field != field[canonical_arcs] for field in fields], axis=0)
    ]
    canonical[collisions] = collisions
    return canonical


class CountAutomata(NamedTuple):
    """Non-empty automata over a shared ``alphabet``. Automaton n starts at state n of the first layer."""

    alphabet: pa.Array
    layers: list[Layer]

    @classmethod
    def from_sorted(
        cls,
        alphabet: pa.Array,
        automaton_ids: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
    ) -> Self:
        """Build minimal automata from distinct ``ngrams``, sorted by ``automaton_ids`` and then word by word.

        Each n-gram reuses the arcs of the prefix it shares with the previous one and adds arcs for its suffix.
        """
        layers = []
        states = automaton_ids
        remaining = np.arange(len(counts), dtype=np.int32)
        lengths = (ngrams != NO_STATE).sum(axis=0, dtype=np.int8)
        for depth, word_ids in enumerate(ngrams, start=1):
            labels = word_ids[remaining]
            has_next = lengths[remaining] > depth
            arc_starts = run_starts(states, labels)
            arc_idx = parent_indices(np.diff(arc_starts, append=len(labels)))
            weights = np.zeros(len(arc_starts), np.int64)
            weights[arc_idx[~has_next]] = counts[remaining[~has_next]]
            targets = _allocate_states(arc_idx[has_next], len(arc_starts))
            layers.append(
                Layer(states[arc_starts], labels[arc_starts], weights, targets)
            )
            states = targets[arc_idx[has_next]]
            remaining = remaining[has_next]
        return cls(alphabet, layers)._minimised()

    def _automaton_of_states(self) -> list[np.ndarray]:
        """Return the automaton ID of each state, per layer. States are numbered in order of first use."""
        automaton_ids = [np.arange(self.layers[0].sources.max(initial=NO_STATE) + 1)]
        for layer in self.layers[:-1]:
            automaton_ids.append(
                automaton_ids[-1][layer.sources[_first_occurrence_mask(layer.targets)]]
            )
        return automaton_ids

    def _minimised(self) -> Self:
        layers = list(self.layers)
        automaton_ids = self._automaton_of_states()
        for depth in reversed(range(1, len(layers))):
            layer, parent_layer = layers[depth], layers[depth - 1]
            canonical = _find_equivalent_states(layer, automaton_ids[depth])
            is_canonical = canonical == np.arange(len(canonical))
            new_state_ids, arc_mask = (
                np.cumsum(is_canonical, dtype=np.int32) - 1,
                is_canonical[layer.sources],
            )
            layers[depth] = Layer(
                new_state_ids[layer.sources[arc_mask]],
                *(field[arc_mask] for field in layer[1:])
            )
            layers[depth - 1] = parent_layer._replace(
                targets=np.append(new_state_ids[canonical], NO_STATE)[
                    parent_layer.targets
                ]
            )
        return CountAutomata(self.alphabet, layers)

    def union(self) -> Self:
        """Merge all automata into one by subset construction, summing the counts of each sequence."""
        layers = []
        input_states = np.arange(self.layers[0].sources.max(initial=NO_STATE) + 1)
        merged_states = np.zeros_like(input_states)
        for layer in self.layers:
            state_idx, arcs = layer.arcs_from(input_states)
            arc_keys = (
                merged_states[state_idx].astype(np.int64) * len(self.alphabet)
                + layer.labels[arcs]
            )
            order = np.argsort(arc_keys)
            arc_keys, arcs = arc_keys[order], arcs[order]
            group_starts = run_starts(arc_keys)
            next_states = layer.targets[arcs]
            continuing_arcs = parent_indices(
                np.diff(group_starts, append=len(arc_keys))
            )[next_states != NO_STATE]
            weights = np.add.reduceat(layer.weights[arcs], group_starts)
            targets = _allocate_states(continuing_arcs, len(group_starts))
            layers.append(
                Layer(
                    *np.divmod(arc_keys[group_starts], len(self.alphabet)),
                    weights,
                    targets
                )
            )
            input_states = next_states[next_states != NO_STATE]
            merged_states = targets[continuing_arcs]
        return CountAutomata(self.alphabet, layers)

    def accepted(self, min_count: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return automaton IDs, n-grams and counts with count >= ``min_count``, in the format of ``from_sorted``."""
        states = np.arange(self.layers[0].sources.max(initial=NO_STATE) + 1)
        prefixes = states[None].astype(np.int32)
        accepted_paths = []
        counts = []
        for depth, layer in enumerate(self.layers, start=1):
            prefix_idx, arcs = layer.arcs_from(states)
            paths = np.vstack(
                [prefixes[:, prefix_idx], layer.labels[arcs].astype(np.int32)]
            )
            is_frequent = layer.weights[arcs] >= min_count
            has_next = layer.targets[arcs] != NO_STATE
            padding = (0, len(self.layers) - depth), (0, 0)
            accepted_paths.append(
                np.pad(paths[:, is_frequent], padding, constant_values=NO_STATE)
            )
            counts.append(layer.weights[arcs[is_frequent]])
            prefixes = paths[:, has_next]
            states = layer.targets[arcs[has_next]]
        paths = np.hstack(accepted_paths)
        order = np.lexsort(paths[::-1])
        return paths[0, order], paths[1:, order], np.concatenate(counts)[order]

    def compose(self, alphabet: pa.Array, ngrams: np.ndarray) -> np.ndarray:
        """Compose each n-gram's linear acceptor with the first automaton and return its count, or 0 if absent."""
        num_labels = len(self.alphabet) + 1
        label_map = (
            pc.index_in(alphabet, self.alphabet).fill_null(num_labels - 1).to_numpy()
        )
        counts = np.zeros(ngrams.shape[1], np.int64)
        lengths = (ngrams != NO_STATE).sum(axis=0)
        active_idx = np.flatnonzero(lengths)
        states = np.zeros_like(active_idx)
        for depth, (layer, word_ids) in enumerate(zip(self.layers, ngrams), start=1):
            arc_keys = pa.array(
                layer.sources.astype(np.int64) * num_labels + layer.labels
            )
            lookup_keys = pa.array(
                states.astype(np.int64) * num_labels + label_map[word_ids[active_idx]]
            )
            arcs = pc.index_in(lookup_keys, arc_keys).fill_null(NO_STATE).to_numpy()
            active_idx = active_idx[arcs != NO_STATE]
            arcs = arcs[arcs != NO_STATE]
            is_last_word = lengths[active_idx] == depth
            counts[active_idx[is_last_word]] = layer.weights[arcs[is_last_word]]
            has_next = ~is_last_word & (layer.targets[arcs] != NO_STATE)
            active_idx = active_idx[has_next]
            states = layer.targets[arcs[has_next]]
        return counts

    def packed(self) -> pa.Array:
        """Serialize each automaton as a list of binary values: the words, weights and targets of each layer.

        The low bit of an encoded weight flags the first arc of a state. A target is encoded as 0 for ``NO_STATE``,
        1 for the next unused state, and otherwise 2 plus its offset back from the newest state.
        """
        automaton_ids = self._automaton_of_states()
        fields = []
        num_automata = len(automaton_ids[0])
        for layer, state_to_automaton in zip(self.layers, automaton_ids):
            arc_counts = np.bincount(
                state_to_automaton[layer.sources], minlength=num_automata
            )
            target_codes = np.where(
                _first_occurrence_mask(layer.targets),
                1,
                2 + np.maximum.accumulate(layer.targets) - layer.targets,
            )
            fields += [
                pc.binary_join(
                    lists_from_counts(self.alphabet.take(layer.labels), arc_counts),
                    _SPACE,
                ),
                pack_lists(
                    2 * layer.weights + np.diff(layer.sources, prepend=NO_STATE),
                    arc_counts,
                ),
                pack_lists(target_codes * (layer.targets != NO_STATE), arc_counts),
            ]
        by_automaton = (
            np.arange(len(fields) * num_automata)
            .reshape(len(fields), num_automata)
            .T.ravel()
        )
        return lists_from_counts(
            pa.concat_arrays(fields).take(by_automaton),
            np.full(num_automata, len(fields)),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> Self:
        """Deserialize one or more ``packed`` lists into automata over a shared alphabet."""
        fields = [pc.list_element(packed, i) for i in range(len(packed[0]))]
        word_fields = [
            field.filter(pc.greater(pc.binary_length(field), 0))
            for field in fields[::_PACKED_FIELDS]
        ]
        words = (
            pc.split_pattern(pa.concat_arrays(word_fields).cast(pa.large_binary()), " ")
            .flatten()
            .dictionary_encode()
        )
        layers, labels = [], words.indices.to_numpy()
        for packed_weights, packed_targets in zip(
            fields[1::_PACKED_FIELDS], fields[2::_PACKED_FIELDS]
        ):
            (weight_codes, _), (target_codes, _) = unpack_lists(
                packed_weights
            ), unpack_lists(packed_targets)
            targets = np.where(
                target_codes == 0,
                NO_STATE,
                np.cumsum(target_codes == 1) - 1 - np.maximum(target_codes - 2, 0),
            ).astype(np.int32)
            layers.append(
                Layer(
                    np.cumsum(weight_codes & 1, dtype=np.int32) - 1,
                    labels[: len(target_codes)],
                    weight_codes >> 1,
                    targets,
                )
            )
            labels = labels[len(target_codes) :]
        return cls(words.dictionary, layers)
