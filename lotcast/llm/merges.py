"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020).

Every pair of adjacent symbols that forms a vocabulary piece is a merge candidate. A priority queue yields
the highest-scoring candidate first, leftmost on ties, and a keyed hash decides whether to merge or drop it.
Merges cannot cross a character pair that occurs in no piece, so a text splits into independent *runs* of
about one word each. Short runs of equal length are merged together in vectorized batches.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from lotcast.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    run_offsets,
    steps,
)
from lotcast.llm.texts import Texts

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
NO_PIECE, MERGED_AWAY = -1, -2
# In the vectorized path, the low bits of a candidate's priority hold its position within the run.
_POSITION_BITS = 6
_NO_CANDIDATE = np.iinfo(np.int32).max >> _POSITION_BITS << _POSITION_BITS
_VECTORIZED_BATCH_CHARS = 1 << 15
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece BPE model that has byte fallback and does not normalize its input."""

    # Each piece's surface bytes and score rank, indexed by piece id.
    surfaces: Texts
    ranks: np.ndarray
    byte_ids: np.ndarray
    # Rows of (code point, id) and (left id, right id, merged id), respectively.
    characters: np.ndarray
    mergers: np.ndarray
    # Rows of (left id, right id) for characters that are adjacent in at least one piece.
    neighbours: np.ndarray
    adds_space: bool

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a ``.model`` file, raising ``ValueError`` if its encoding is lossy or cannot be reproduced here."""
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = np.array(
            [sp.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        probe = "A  ﬁ\t "
        if (
            not all(map(sp.is_byte, byte_ids.tolist()))
            or sp.decode(sp.encode(probe)) != probe
        ):
            raise ValueError(
                f"{path} cannot encode losslessly: it lacks byte fallback, or normalizes its input"
            )

        special_checks = sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused
        normal_ids = (
            n for n in range(len(sp)) if not any(check(n) for check in special_checks)
        )
        ids = {sp.id_to_piece(n).replace(SPACE_MARK, " "): n for n in normal_ids}
        surfaces = {n: piece.encode() for piece, n in ids.items()} | {
            n: bytes([b]) for b, n in enumerate(byte_ids)
        }
        splits = (
            (piece[:i], piece[i:], n)
            for piece, n in ids.items()
            for i in range(1, len(piece))
        )
        char_pairs = {pair for piece in ids for pair in zip(piece, piece[1:])}
        model = PieceModel(
            Texts.of(pa.array([surfaces.get(n, b"") for n in range(len(sp))])),
            np.unique([-sp.get_score(n) for n in range(len(sp))], return_inverse=True)[
                1
            ].astype(np.int32),
            byte_ids,
            np.array(
                [(ord(piece), n) for piece, n in ids.items() if len(piece) == 1],
                np.int32,
            ),
            np.array(
                [(ids[a], ids[b], n) for a, b, n in splits if a in ids and b in ids],
                np.int32,
            ),
            np.array(
                sorted(
                    (ids[a], ids[b]) for a, b in char_pairs if a in ids and b in ids
                ),
                np.int32,
            ),
            sp.normalize("a").startswith(SPACE_MARK),
        )
        sample = "".join(list(ids)[::50])
        if Encoder(model).encode(Texts.of(pa.array([sample])), np.zeros(1))[
            0
        ].tolist() != sp.encode(sample):
            raise ValueError(f"{path} is not a BPE model")
        return model

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode id sequences to bytes, ignoring control and out-of-vocabulary ids."""
        in_vocab = (ids >= 0) & (ids < len(self.ranks))
        pieces = Texts.of(self.surfaces.to_arrow().take(pa.array(ids, mask=~in_vocab)))
        texts = Texts(pieces.data, pieces.offsets[offsets])
        has_leading_space = (texts.lengths > 0) & (
            np.append(texts.data, np.uint8(0))[texts.offsets[:-1]] == ord(" ")
        )
        prefixed = has_leading_space & self.adds_space
        return Texts(
            np.delete(texts.data, texts.offsets[:-1][prefixed]),
            texts.offsets - lengths_to_offsets(prefixed),
        )


class Encoder:
    """A BPE encoder with task-local lookup tables. Each merge candidate is skipped with probability ``dropout``."""

    def __init__(self, model: PieceModel, dropout: float = 0.0):
        self.model = model
        self.skip_below = np.uint64(round(dropout * 2**32))
        self.character_ids = np.full(_NUM_CODE_POINTS, NO_PIECE, np.int32)
        self.character_ids[model.characters[:, 0]] = model.characters[:, 1]
        self.neighbours = pd.Index(self._pair(*model.neighbours.T))
        self.pairs = pd.Index(self._pair(*model.mergers.T[:2]))
        # A lookup miss returns -1, which selects the sentinel at the end of these two arrays.
        self.merger_ids = np.append(model.mergers[:, 2], np.int32(NO_PIECE))
        self.priorities = np.append(
            model.ranks << _POSITION_BITS, np.int32(_NO_CANDIDATE)
        )
        self.piece_keys = mix64(np.arange(len(model.ranks)))
        self.by_halves = {}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(len(self.model.ranks) + 1) + right

    def _merger(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merger_ids[self.pairs.get_indexer(self._pair(left, right))]

    def _skips(self, position_keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            np.multiply(position_keys ^ self.piece_keys[pieces], GOLDEN_GAMMA) >> 32
            < self.skip_below
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, position_keys: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized merges to the runs in the columns of ``symbols``, one candidate per run per iteration."""
        length, num_runs = symbols.shape
        # Flatten in row-major order. A sentinel row of NO_PIECE acts as the neighbour past either end of a run.
        symbols = np.append(symbols, np.full(num_runs, NO_PIECE, np.int32))
        position_keys = position_keys.ravel()
        idx = np.arange(len(symbols))
        succ = idx + num_runs
        pred = idx - num_runs
        pos = np.repeat(np.arange(length + 1, dtype=np.int32), num_runs)
        pieces = np.full(len(symbols), NO_PIECE, np.int32)
        pieces[: -2 * num_runs] = self._merger(
            symbols[: -2 * num_runs], symbols[num_runs:-num_runs]
        )
        queue = self.priorities[pieces] | pos
        while True:
            best = queue.reshape(-1, num_runs)[: length - 1].min(axis=0)
            if not len(active_runs := np.flatnonzero(best < _NO_CANDIDATE)):
                return symbols[:-num_runs].reshape(length, num_runs)
            left = (
                best[active_runs] & (1 << _POSITION_BITS) - 1
            ) * num_runs + active_runs
            queue[left] = _NO_CANDIDATE
            left = left[~self._skips(position_keys[left], pieces[left])]
            right = succ[left]
            right_succ = succ[right]
            symbols[left], symbols[right], queue[right] = (
                pieces[left],
                MERGED_AWAY,
                _NO_CANDIDATE,
            )
            succ[left], pred[right_succ] = right_succ, left
            left_pred = pred[left]
            candidate_idx = np.concatenate(
                [left_pred[left_pred >= 0], left[right_succ < length * num_runs]]
            )
            pieces[candidate_idx] = merged_ids = self._merger(
                symbols[candidate_idx], symbols[succ[candidate_idx]]
            )
            queue[candidate_idx] = self.priorities[merged_ids] | pos[candidate_idx]

    def _candidates(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each mergeable id pair to its (rank, merged id). Built lazily because few tasks need it."""
        if not self.by_halves:
            ranks = self.model.ranks.tolist()
            self.by_halves = {
                (left, right): (ranks[n], n)
                for left, right, n in self.model.mergers.tolist()
            }
        return self.by_halves

    def _merge_with_heap(self, run: np.ndarray, position_keys: np.ndarray) -> list[int]:
        """Apply merges using a heap, for a single run that is too long to rescan for every candidate."""
        symbols = [*run.tolist(), NO_PIECE]
        candidates = self._candidates()
        succ = list(range(1, len(run) + 2))
        pred = list(range(-1, len(run)))
        queue = []

        def push_candidate(left):
            if (
                left >= 0
                and (pair := (symbols[left], symbols[succ[left]])) in candidates
            ):
                heapq.heappush(queue, (candidates[pair][0], left, pair))

        for left in range(len(run)):
            push_candidate(left)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right, (_, piece) = succ[left], candidates[pair]
            if (symbols[left], symbols[right]) == pair and not self._skips(
                position_keys[left], piece
            ):
                symbols[left], symbols[right] = piece, MERGED_AWAY
                succ[left], pred[succ[right]] = succ[right], left
                push_candidate(pred[left])
                push_candidate(left)
        return symbols[:-1]

    def _merge(
        self, symbols: np.ndarray, position_keys: np.ndarray, text_starts: np.ndarray
    ) -> None:
        is_run_start = np.ones(len(symbols) + 1, bool)
        is_run_start[1:-1] = (
            self.neighbours.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_run_start[text_starts] = True
        bounds = np.flatnonzero(is_run_start)
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_long = lengths >= 1 << _POSITION_BITS
        for run in map(slice, starts[is_long], bounds[1:][is_long]):
            symbols[run] = self._merge_with_heap(symbols[run], position_keys[run])
        short_runs = np.flatnonzero(~is_long & (lengths > 1))
        short_runs = short_runs[
            np.argsort(lengths[short_runs].astype(np.uint8), kind="stable")
        ]
        for length_bucket in (
            np.split(short_runs, run_offsets(lengths[short_runs])[1:-1])
            if len(short_runs)
            else []
        ):
            length = int(lengths[length_bucket[0]])
            for batch in steps(len(length_bucket), _VECTORIZED_BATCH_CHARS // length):
                idx = starts[length_bucket[batch]] + np.arange(length)[:, None]
                symbols[idx] = self._merge_in_lockstep(symbols[idx], position_keys[idx])

    def encode(self, texts: Texts, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Dropout is determined by text key, position and piece."""
        prefixed = (texts.lengths > 0) & self.model.adds_space
        data = np.insert(texts.data, texts.offsets[:-1][prefixed], ord(" "))
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_starts = np.searchsorted(
            byte_offsets, texts.offsets + lengths_to_offsets(prefixed)
        )
        symbols = self.character_ids[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        base_keys = np.repeat(
            mix64(keys) - text_starts[:-1].astype(np.uint64), np.diff(text_starts)
        )
        self._merge(
            symbols,
            mix64(base_keys + np.arange(len(symbols), dtype=np.uint64)),
            text_starts,
        )

        # Use byte fallback for unknown characters, and for a literal SPACE_MARK to distinguish it from a space.
        token_idx = np.flatnonzero(symbols != MERGED_AWAY)
        ids = symbols[token_idx]
        widths = np.ones(len(token_idx), np.int64)
        unknown_idx = token_idx[ids == NO_PIECE]
        widths[ids == NO_PIECE] = byte_lengths = (
            byte_offsets[unknown_idx + 1] - byte_offsets[unknown_idx]
        )
        ids, (char_idx, byte_idx) = np.repeat(ids, widths), expand_ranges(byte_lengths)
        ids[ids == NO_PIECE] = self.model.byte_ids[
            data[byte_offsets[unknown_idx][char_idx] + byte_idx]
        ]
        return ids, lengths_to_offsets(widths)[np.searchsorted(token_idx, text_starts)]
