"""Array-backed SentencePiece vocabulary: pieces, log-probabilities and a matching automaton."""

from __future__ import annotations

from array import array
from functools import cached_property
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shapescan.llm.buffers import split_at_offsets, flatten_bytes, lengths_to_offsets

_SPACE_MARK = "▁".encode()
_ZIPF_SHIFT = 2.7
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10]).tolist()


class PieceVocabulary:
    """A SentencePiece vocabulary stored as UTF-8, with the whitespace marker replaced by a plain space.

    Unigram scores are already log-probabilities. BPE scores are only ranks, so they are converted to
    probabilities using the Zipf-Mandelbrot law. Byte and unknown pieces score below all others.

    Pieces are matched by an Aho-Corasick automaton that scans the text right to left, starting in state 0.
    The state at a position is the longest piece suffix starting there, which determines all pieces that start
    there. These matches are stored in ``match_lengths`` and ``match_ids``, grouped by state.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self.unknown_id = processor.unk_id()
        self._adds_space = processor.normalize(b"a").startswith(_SPACE_MARK)
        self._byte_ids: dict[int, int] = {}
        surfaces, normal_pieces = [], {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode().replace(_SPACE_MARK, b" "))
                if not processor.is_unused(piece_id):
                    normal_pieces[surfaces[piece_id]] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.scores = self._log_probabilities(list(normal_pieces.values()))
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[
            tuple(
                zip(*{pair for surface in normal_pieces for pair in pairwise(surface)})
            )
            or ([], [])
        ] = True
        self.joinable[:, 0x80:0xC0] = True
        self._build_automaton(normal_pieces)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules to each text."""
        normalized = map(
            self._processor.normalize, texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [text.replace(_SPACE_MARK, b" ") for text in normalized], pa.large_binary()
        )

    def states_before(
        self, states: np.ndarray, preceding_bytes: np.ndarray
    ) -> np.ndarray:
        """Advance each automaton state one byte to the left."""
        return self._steps.take(states.astype(np.intp) << 8 | preceding_bytes)

    def states_of(self, normalized: bytes) -> array[int]:
        """Return the automaton state at each byte of a normalized text."""
        transitions = memoryview(self._steps)
        reversed_states = accumulate(
            reversed(normalized),
            lambda state, byte: transitions[state << 8 | byte],
            initial=0,
        )
        return array("i", reversed_states)[:0:-1]

    def match_range(self, state: int) -> range:
        return range(*self._first_match[state : state + 2].tolist())

    def matches(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-state match counts and the flattened match lengths and ids, longest first within a state."""
        counts = self._n_matches.take(states)
        offsets = lengths_to_offsets(counts)
        indices = np.repeat(
            self._first_match.take(states) - offsets[:-1], counts
        ) + np.arange(offsets[-1])
        return counts, self.match_lengths.take(indices), self.match_ids.take(indices)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists are treated as empty, and invalid ids as the unknown piece."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        decoded = split_at_offsets(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if not self._adds_space:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    def _log_probabilities(self, normal_ids: list[int]) -> np.ndarray:
        scores = np.array(
            [self._processor.get_score(piece_id) for piece_id in normal_ids]
        )
        if np.all(scores == np.round(scores)):
            weights = 1 / (np.arange(len(normal_ids)) + 1 + _ZIPF_SHIFT)
            scores = np.log(weights / weights.sum())
        log_probabilities = np.full(len(self._surfaces), scores.min() - 1)
        log_probabilities[normal_ids] = scores
        return log_probabilities

    def _build_automaton(self, normal_pieces: dict[bytes, int]) -> None:
        suffixes = {
            surface[start:]
            for surface in normal_pieces
            for start in range(len(surface))
        }
        suffixes = sorted(
            suffixes | {bytes([byte]) for byte in range(256)},
            key=lambda suffix: (len(suffix), suffix),
        )
        states = {suffix: state for state, suffix in enumerate([b"", *suffixes])}
        self._arrivals = np.array(
            [0, *(states[suffix[1:]] << 8 | suffix[0] for suffix in suffixes)]
        )
        self._depth_bounds = lengths_to_offsets(np.bincount(list(map(len, states))))
        matches = [
            [],
            *(self._starting_pieces(suffix, normal_pieces) for suffix in suffixes),
        ]
        self._n_matches = np.array(list(map(len, matches)))
        self._first_match = lengths_to_offsets(self._n_matches)
        lengths, ids = zip(*chain.from_iterable(matches))
        self.match_lengths, self.match_ids = np.array(lengths, np.uint16), np.array(
            ids, np.int32
        )

    def _starting_pieces(
        self, text: bytes, normal_pieces: dict[bytes, int]
    ) -> list[tuple[int, int]]:
        """Return (length, id) for each piece that is a prefix of ``text``.

        An out-of-vocabulary character falls back to byte pieces if available, otherwise to the unknown piece.
        """
        matches = [
            (length, normal_pieces[text[:length]])
            for length in range(len(text), 0, -1)
            if text[:length] in normal_pieces
        ]
        char_width = _CHARACTER_BYTES[text[0]]
        byte_id = self._byte_ids.get(text[0])
        if matches and matches[-1][0] == char_width:
            return matches
        return [
            *matches,
            (char_width, self.unknown_id) if byte_id is None else (1, byte_id),
        ]

    @cached_property
    def _steps(self) -> np.ndarray:
        """Transition table indexed by state and byte. It is large, so it is built lazily rather than sent to executors."""
        transitions = np.zeros(
            (len(self._arrivals), 256), np.min_scalar_type(len(self._arrivals))
        )
        for start, end in pairwise(self._depth_bounds[1:]):
            incoming_edges = self._arrivals[start:end]
            failure_links = transitions.take(incoming_edges)
            transitions.put(incoming_edges, np.arange(start, end))
            transitions[start:end] = transitions[failure_links]
        return transitions.ravel()
