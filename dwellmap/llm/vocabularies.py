"""Load public tokenizer vocabularies from caller-supplied files. No training is done here."""

import base64
import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from dwellmap.llm.arrays import Lists, binary_array, sizes_to_offsets

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]{200}"

# True for bytes that are never the last byte of a UTF-8 whitespace character.
_ENDS_WORD = np.ones(256, bool)
_ENDS_WORD[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False


def vocabulary_file(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_pieces(path: str) -> list[bytes]:
    """Read token bytes from a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return [base64.b64decode(fields[0]) for fields in lines if fields]


class _ByteLevelBpe:
    """Byte-level BPE encoder that encodes each distinct word in a batch only once.

    No token spans a non-whitespace character and a following space. Texts can therefore be split
    before such spaces, and words bounded by these splits can be encoded together in any order.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_sizes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: list[bytes]) -> Lists:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _ENDS_WORD[data[:-1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(word_offsets, data).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices.to_numpy())
        return Lists(
            tokens.values, tokens.bounds[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> Lists:
        sizes = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2], "u1")
        offsets = sizes_to_offsets(sizes)
        batchable = (data[offsets[:-1]] == ord(" ")) & _ENDS_WORD[data[offsets[1:] - 1]]
        batched_ids = self._ids(
            data[: offsets[-1]][np.repeat(batchable, sizes)].tobytes()
        )
        unbatched_ids = [
            self._ids(word) for word in words.filter(~batchable).to_pylist()
        ]
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[batched_ids]),
            sizes_to_offsets(sizes[batchable]),
        )
        counts = np.concatenate(
            [np.diff(token_offsets), np.fromiter(map(len, unbatched_ids), np.int64)]
        )
        encoded = Lists(
            np.concatenate([batched_ids, *unbatched_ids]), sizes_to_offsets(counts)
        )
        return encoded.take(
            np.where(
                batchable, np.cumsum(batchable), batchable.sum() + np.cumsum(~batchable)
            )
            - 1
        )

    def _ids(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(text.decode(), disallowed_special=())


class Encoder:
    """Encodes text as token IDs using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE runs on ``tiktoken``, which produces the same IDs much faster. Other
    definitions fall back to ``tokenizers``, as do texts with added tokens or whitespace runs that
    could exhaust tiktoken's regex engine. Each backend is built lazily, so on a worker it lives
    only as long as the broadcast variable that holds the encoder.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._ranks = _byte_ranks(config)
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._needs_tokenizers = "|".join(
            [_LONG_WHITESPACE_PATTERN, *added_token_patterns]
        )

    @cached_property
    def _fast(self) -> _ByteLevelBpe | None:
        return self._ranks and _ByteLevelBpe(self._ranks)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text as a uint32 array."""
        if not self._fast:
            return [self._encode_one(text) for text in texts.to_pylist()]
        fallback_mask = pc.match_substring_regex(texts, self._needs_tokenizers)
        fast_ids = self._fast.encode(
            pc.if_else(fallback_mask, "", texts).cast(pa.binary()).to_pylist()
        )
        return [
            self._encode_one(texts[row].as_py()) if needs_fallback else fast_ids[row]
            for row, needs_fallback in enumerate(fallback_mask.to_pylist())
        ]

    def _encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(model.get(name) for name in unsupported_options)
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    # These vocabularies map printable non-space bytes to themselves and the rest to U+0100 onward.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(remapped)}
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocab = model["vocab"]
    if not char_to_byte.keys() <= vocab.keys() or merged != sorted(
        merged, key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
