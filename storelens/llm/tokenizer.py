"""Encode full texts as token IDs using a Hugging Face `tokenizers` file."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern, and the bytes that appear unescaped in its vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# `_SPLIT_PATTERN` always splits before a space that follows a visible character, so it is safe to chunk there.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=[\w!-~]) ")
_PART_CHARS = 1 << 16


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


class TextEncoder:
    """Encodes text to the same token IDs as `Tokenizer.encode(text, add_special_tokens=False)`.

    Plain byte-level BPE uses tiktoken with the file's vocabulary, which produces the same IDs five times
    as fast. The file is read when the encoder is constructed, so executors do not need access to it.
    If `match_special_tokens` is false, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, match_special_tokens: bool = True):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._match_special_tokens = match_special_tokens

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as an array of uint32 token IDs."""
        decoded = text.decode(errors="replace")
        if self._fast is None:
            return self._encode_as_defined(decoded)
        parts, start = [], 0
        while boundary := _SAFE_SPLIT_PATTERN.search(decoded, start + _PART_CHARS):
            parts.append(self._encode_part(decoded[start : boundary.start()]))
            start = boundary.start()
        return np.concatenate([*parts, self._encode_part(decoded[start:])])

    def _encode_part(self, part: str) -> np.ndarray:
        if len(part) > 2 * _PART_CHARS or any(
            token in part for token in self._added_tokens
        ):
            return self._encode_as_defined(part)
        return self._fast.encode_to_numpy(part, disallowed_special=())

    def _encode_as_defined(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = not self._match_special_tokens
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        ]

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        definition = json.loads(self._definition)
        if not _is_plain_byte_bpe(definition):
            return None
        escaped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        codepoint_to_byte = {256 + i: byte for i, byte in enumerate(escaped_bytes)}
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in self._added_tokens
        }
        return tiktoken.Encoding(
            "byte-bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check that the tokenizer only applies standard byte-level splitting and BPE merges, with IDs in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        definition["normalizer"]
        or not is_standard
        or pre_tokenizer["add_prefix_space"]
        or model.get("type") != "BPE"
    ):
        return False
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return False
    if any(
        " " in token["content"] or token["rstrip"]
        for token in definition["added_tokens"]
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
