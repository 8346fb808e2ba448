"""Byte-level BPE vocabulary loaded from a `tokenizers` JSON file, with encoding, decoding and concatenation."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from reelmill.llm.batches import concat_bytes, to_list_array, run_starts

# Split regex used by the byte-level pre-tokenizer.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whether the pattern splits at a position depends on at most four characters on either side of it.
_SPLIT_CONTEXT_BYTES = 16

# tiktoken is four times as fast as tokenizers, but its pre-tokenizer overflows on a million consecutive spaces.
_TIKTOKEN_CHARS = 500_000

_CHAIN_BYTES = 128 * 1024

# Lookup by byte: True if no whitespace character ends in that byte. U+3000 is the highest whitespace code point.
_ENDS_WORD = ~np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def _unicode_to_bytes() -> dict[str, int]:
    """Map the characters used in the tokenizer file to the bytes they represent.

    Printable bytes represent themselves; the rest are assigned consecutive code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model.get("merges", [])
    ]
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in merge_pairs]
    requirements = {
        "a byte-level BPE model": model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel",
        "the usual splitting": pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space"),
        "no normalizer and no dropout": not config["normalizer"]
        and not model.get("dropout"),
        "ids in the order of the merges": merged_ids == sorted(merged_ids),
        "added tokens that match as they are": not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {'; '.join(unmet)}")


@dataclass
class Vocabulary:
    """A tokenizer's JSON `definition`, the `ranks` of its regular tokens and the ids of its `special` tokens."""

    definition: str
    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_json(cls, definition: str) -> Vocabulary:
        config = json.loads(definition)
        _check_supported(config)
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_decoder = _unicode_to_bytes()
        vocab = config["model"]["vocab"]
        ranks = {
            bytes(map(byte_decoder.get, token)): vocab[token]
            for token in vocab
            if token not in special
        }
        return cls(definition, ranks, special)

    @cached_property
    def _tiktoken(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self.ranks.items()}
        by_id |= {token_id: token.encode() for token, token_id in self.special.items()}
        return pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.diff(concat_bytes(self._tokens)[1])

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special tokens in the text are recognized, but none are added."""
        if len(text) > _TIKTOKEN_CHARS:
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
        return self._tiktoken.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )

    def _encode_chained(self, words: pa.Array) -> list[pa.ListArray]:
        """Encode words in concatenated batches and return the token ids of each word.

        Each word must start with a space and not end in whitespace, so that no token spans two words.
        """
        data, offsets = concat_bytes(words)
        batches = []
        for start, end in pairwise(
            [*run_starts(offsets[:-1] // _CHAIN_BYTES), len(words)]
        ):
            ids = self.encode(data[offsets[start] : offsets[end]].tobytes().decode())
            token_ends = offsets[start] + np.cumsum(self._token_bytes[ids])
            list_offsets = np.searchsorted(
                token_ends, offsets[start : end + 1], "right"
            )
            batches.append(pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids))
        return batches

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a non-empty array of texts as `encode` would, tokenizing each distinct word only once.

        Texts are split before each space that follows a non-whitespace character, where the pattern always splits.
        """
        data, offsets = concat_bytes(texts)
        if not len(data) or any(" " in token for token in self.special):
            return to_list_array(
                [self.encode(text or "") for text in texts.to_pylist()]
            )
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data == 0x20)
        is_boundary[space_positions] = _ENDS_WORD[data[space_positions - 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()

        word_bytes, word_offsets = concat_bytes(words.dictionary)
        is_batchable = (word_bytes[word_offsets[:-1]] == 0x20) & _ENDS_WORD[
            word_bytes[word_offsets[1:] - 1]
        ]
        encodings = self._encode_chained(words.dictionary.filter(is_batchable))
        if unbatched_words := words.dictionary.filter(~is_batchable).to_pylist():
            encodings.append(
                to_list_array([self.encode(word) for word in unbatched_words])
            )
        positions = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                is_batchable.sum() + np.cumsum(~is_batchable),
            )
            - 1
        )
        by_word = pa.concat_arrays(encodings).take(positions[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            by_word.offsets.take(np.searchsorted(boundaries, offsets)), by_word.values
        )

    def decode(self, encodings: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Invalid UTF-8 becomes U+FFFD, and a null list becomes an empty string."""
        data, offsets = concat_bytes(self._tokens.take(encodings.flatten()))
        ends = offsets[np.cumsum(encodings.value_lengths().fill_null(0).to_numpy())]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise([0, *ends])
        ]

    def _starts_character(self, token_id: int) -> bool:
        return self._tokens[token_id].as_py()[0] & 0xC0 != 0x80

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the encoding of two concatenated texts, given the encoding of each.

        A window around the boundary is re-encoded, and doubled until both its ends match the original tokens.
        A token sequence is the encoding of its text if every adjacent pair is, so splicing within a matching
        overlap is exact, provided that the overlap is longer than the context the pre-tokenizer depends on.
        """
        overlap = (
            _SPLIT_CONTEXT_BYTES
            + max((len(token.encode()) for token in self.special), default=0)
            + 2
        )
        radius = 2 * overlap
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and not self._starts_character(left[start]):
                start -= 1
            while end < len(right) and not self._starts_character(right[end]):
                end += 1
            (text,) = self.decode(
                to_list_array([np.concatenate([left[start:], right[:end]])])
            )
            window = self.encode(text)
            left_matches = start == 0 or np.array_equal(
                window[:overlap], left[start : start + overlap]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-overlap:], right[end - overlap : end]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            radius *= 2
