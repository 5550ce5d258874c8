"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from holdfast.errors import InputError

# tokenizer.json encodes these bytes as the matching Latin-1 characters, and all others as code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``tokens`` maps token ids to bytes, and ``byte_ids`` maps single bytes to token ids.

    Row r of ``merges`` holds the left, right and merged token ids of the merge with rank r. ``added`` maps added tokens,
    such as ``<|endoftext|>``, to their ids. These encode as a single token wherever they occur in a text.
    """

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file, ignoring its truncation and padding settings. Executors don't need the file."""
        return cls.from_json(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def from_json(cls, content: str) -> "Vocabulary":
        """Parse a tokenizer config, rejecting unsupported settings that would change the encoding."""
        config = json.loads(content)
        _validate_byte_level_bpe(config)
        token_ids = config["model"]["vocab"]
        merges = config["model"]["merges"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max(*token_ids.values(), *added_tokens.values()) + 1)
        for token_str, token_id in [
            *token_ids.items(),
            *((token.decode(), token_id) for token, token_id in added_tokens.items()),
        ]:
            tokens[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token_str))
                if set(token_str) <= _CHAR_TO_BYTE.keys()
                else token_str.encode()
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return cls(
            tokens,
            np.array(
                [
                    token_ids[character]
                    for character in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
                ],
                np.int32,
            ),
            np.array(
                [
                    (token_ids[left], token_ids[right], token_ids[left + right])
                    for left, right in pairs
                ],
                np.int64,
            ).reshape(-1, 3),
            added_tokens,
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    checks = {
        "is not BPE over all 256 bytes": model.get("type") != "BPE"
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys(),
        "splits words in another way": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "changes the text first": config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space"),
        f"sets one of {model_options}": any(
            model.get(option) for option in model_options
        ),
        f"sets one of {token_options}": any(
            token.get(option) for token in added_tokens for option in token_options
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise InputError(
            f"only plain byte-level BPE is supported, but this tokenizer {' and '.join(errors)}"
        )
