r"""Vectorized pre-tokenization for byte-level BPE.

Texts are split on added tokens, and the remaining segments are split as if by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Split points are computed for a whole batch at once by comparing the classes of adjacent characters.
"""

import re
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm.texts import Texts, ranges, find_runs

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@cache
def _character_class(point: int) -> int:
    """Classify a code point with ``tokenizers``, whose Unicode version may differ from Python's or a regex package's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + chr(point))) == 1:
            return char_class
    return _SPACE


def _byte_classes(texts: Texts) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(texts.data).translate(bytes(map(_character_class, range(256)))),
        np.uint8,
    )
    non_ascii = np.flatnonzero(texts.octets >= 0x80)
    code_points = np.frombuffer(
        texts.octets[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.fromiter(map(_character_class, unique_points.tolist()), np.uint8)[
        inverse
    ]
    classes[non_ascii] = char_classes[np.cumsum(~texts.continues[non_ascii]) - 1]
    return classes


class PreTokens:
    """Dictionary-encoded pre-tokens for a batch. Text ``i`` has pre-tokens ``bounds[i]`` to ``bounds[i + 1]``.

    ``codes`` holds each pre-token's index into ``distinct``. ``fragile`` lists sets of byte ranges within which
    truncating the text would change how it is split. Each range starts at a pre-token boundary, and later sets take
    precedence where they overlap.
    """

    def __init__(self, texts: Texts, added_tokens: Iterable[bytes]):
        self._texts = texts
        added_starts, added_ends = self._find(added_tokens)
        segment_bounds = np.unique(
            np.concatenate([texts.bounds, added_starts, added_ends])
        )
        classes = _byte_classes(texts)
        self._cuts = np.ones(len(texts.data) + 1, bool)
        self._cuts[1:-1] = classes[1:] != classes[:-1]
        split_whitespace = self._attach_spaces(classes == _SPACE, segment_bounds)
        self._cuts[segment_bounds] = True
        contraction_prefixes = self._cut_contractions(
            segment_bounds, added_starts, added_ends
        )
        self._cuts[ranges(added_starts + 1, added_ends - added_starts - 1)] = False

        offsets = np.flatnonzero(self._cuts)
        encoded = Texts(texts.data, offsets).to_arrow().dictionary_encode()
        self.codes: pa.Array = encoded.indices
        self.distinct: pa.Array = encoded.dictionary
        self.bounds = np.searchsorted(offsets, texts.bounds)

        # A truncated added token is ordinary text, so it can merge with the two preceding pre-tokens.
        lookback_starts = offsets[
            np.maximum(np.searchsorted(offsets, added_starts) - 2, 0)
        ]
        segment_starts = np.union1d(texts.bounds, added_ends)
        min_starts = segment_starts[
            np.searchsorted(segment_starts, added_starts, "right") - 1
        ]
        self.fragile = [
            (np.maximum(lookback_starts, min_starts), added_ends - 1),
            split_whitespace,
            contraction_prefixes,
        ]

    def _find(self, added_tokens: Iterable[bytes]) -> np.ndarray:
        """Return the start and end offsets of added tokens, using leftmost-longest matching."""
        data, spans = self._texts.data, []
        if present := sorted(
            (token for token in added_tokens if token in data), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            for start, end in pairwise(self._texts.bounds.tolist()):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _attach_spaces(
        self, is_space: np.ndarray, segment_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split off the last character of each whitespace run before a word, attaching a plain space to that word."""
        starts, ends = find_runs(is_space, segment_bounds)
        before_word = ~np.isin(ends, segment_bounds, kind="table")
        starts = starts[before_word]
        ends = ends[before_word]
        last = ends - 1
        while (is_continuation := self._texts.continues[last]).any():
            last -= is_continuation
        self._cuts[last] = True
        self._cuts[ends[self._texts.octets[last] == ord(" ")]] = False
        return starts[last > starts], ends[last > starts]

    def _cut_contractions(
        self,
        segment_bounds: np.ndarray,
        added_starts: np.ndarray,
        added_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Make a contraction its own pre-token when its apostrophe is at a pre-token boundary."""
        octets, prefix_starts = self._texts.octets, []
        apostrophes = np.flatnonzero((octets == ord("'")) & self._cuts[:-1])
        n_started, n_ended = (
            np.searchsorted(bounds, apostrophes, "right")
            for bounds in (added_starts, added_ends)
        )
        apostrophes = apostrophes[n_started == n_ended]
        remaining_bytes = (
            segment_bounds[np.searchsorted(segment_bounds, apostrophes, "right")]
            - apostrophes
        )
        for contraction in CONTRACTIONS:
            matches = apostrophes[remaining_bytes >= len(contraction)]
            for offset, byte in enumerate(contraction):
                matches = matches[octets[matches + offset] == byte]
            self._cuts[matches + 1] = False
            self._cuts[matches + len(contraction)] = True
            if len(contraction) > 2:
                prefix_starts.append(matches)
        starts = np.concatenate(prefix_starts)
        return starts, starts + 2
