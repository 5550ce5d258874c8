"""Batches of texts stored in one contiguous byte buffer for vectorized word and span operations."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in ``mask``, split at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the given ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row where any key differs from the previous row."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(array: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``array.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(array.value_lengths().fill_null(0).to_numpy())


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @cached_property
    def continues(self) -> np.ndarray:
        """Boolean mask of the UTF-8 continuation bytes."""
        return self.octets & 0xC0 == 0x80

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def character_offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.continues), byte_offsets
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted, non-empty byte ranges to one list of code point spans per text."""
        span_offsets = np.searchsorted(starts, self.bounds)
        text_starts = np.repeat(self.bounds[:-1], np.diff(span_offsets))
        text_starts, starts, ends = self.character_offsets(
            np.stack([text_starts, starts, ends])
        )
        return to_list_array(
            span_offsets,
            pa.StructArray.from_arrays(
                [starts - text_starts, ends - text_starts], ["start", "end"]
            ),
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        return Texts(
            self.octets[ranges(starts, ends - starts)].tobytes(),
            lengths_to_offsets(ends - starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte ranges removed. Ranges must be sorted, disjoint and non-empty."""
        retained_slices = map(
            slice, [0, *ends.tolist()], [*starts.tolist(), len(self.data)]
        )
        bytes_removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(
            b"".join(self.data[part] for part in retained_slices),
            self.bounds - bytes_removed_before,
        )


class Words:
    """Texts split into words on ``separators``. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Texts, separators: bytes = WHITESPACE):
        in_word = np.frombuffer(
            texts.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self.texts, self.separators = texts, separators
        self.starts, self.ends = find_runs(in_word, texts.bounds)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """Row index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def encode(self, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(indices, dictionary)``. ``lower`` lowercases ASCII letters only."""
        word_bytes = self.texts.data.translate(None, self.separators)
        words = Texts(
            word_bytes.lower() if lower else word_bytes,
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = words.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.rows, values, len(self.texts))

    def byte_ranges(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run of words selected by ``mask``."""
        run_starts, run_ends = find_runs(mask, self.bounds)
        return self.starts[run_starts], self.ends[run_ends - 1]
