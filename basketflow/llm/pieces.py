"""Streaming BPE pre-tokenization: split text, in bounded chunks, into the pieces within which merges are applied."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

# The two common split patterns: one drops whitespace, the other keeps each word's leading space. In both, a piece is an
# English contraction or a run of one character class, so two characters of context determine where it ends.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_WORD_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTEXT_LENGTH = 3

# Matches anything outside Latin, basic Cyrillic, dashes and quotes, and the original Han and Hangul blocks. Those
# ranges are classified and lowercased identically in every Unicode version and are unchanged by NFC. Other text uses
# the tokenizer library's own Unicode tables.
_NORMALIZATION_SENSITIVE = re.compile(
    r"[^\x00-\x1b\u0020-\u02ff\u0400-\u045f\u2010-\u2027\u4e00-\u9fa5\uac00-\ud7a3]"
)
_NEVER_COMPOSES = regex.compile(r"(?=\p{ccc=0})\p{NFC_QC=Yes}")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class PreTokenizer:
    """Applies the normalizer and split pattern defined in a tokenizer file."""

    def __init__(self, description: dict[str, Any], chunk_chars: int):
        pattern = _get_split_pattern(description["pre_tokenizer"])
        steps = _get_stage_steps(description["normalizer"], "normalizers")
        supported_steps = [
            {"type": "NFC"},
            {"type": "Lowercase"},
            *([_COLLAPSE_WHITESPACE] if pattern == WORD_SPLIT_PATTERN else []),
        ]
        if not all(step in supported_steps for step in steps):
            raise ValueError(
                "only composition, lower-casing and folding of dropped white space can be streamed"
            )
        normalizer_only_config = {
            "normalizer": description["normalizer"],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._normalizer = Tokenizer.from_str(
            json.dumps(normalizer_only_config)
        ).normalizer
        self._lower_case = {"type": "Lowercase"} in steps
        self._any_text = Split(Regex(pattern), "removed", invert=True)
        self._settled_text = regex.compile(pattern)
        self._chunk_chars = chunk_chars

    def pieces(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[list[str], str]]:
        """For each chunk of `text[start:end]`, yield the pieces that end in it and the prefix of any unfinished piece.

        A non-empty prefix is continued by the next piece or prefix.
        """
        carryover = ""
        while start < end:
            boundary = _NEVER_COMPOSES.search(
                text, min(start + self._chunk_chars, end), end
            )
            chunk_end = boundary.start() if boundary else end
            chunk, pieces = self._split(carryover, text[start:chunk_end])
            prefix, carryover = (
                _defer_unstable_pieces(chunk, pieces) if chunk_end < end else ("", "")
            )
            yield pieces, prefix
            start = chunk_end

    def _split(self, carryover: str, raw_text: str) -> tuple[str, list[str]]:
        if not _NORMALIZATION_SENSITIVE.search(carryover + raw_text):
            chunk = carryover + (raw_text.lower() if self._lower_case else raw_text)
            return chunk, self._settled_text.findall(chunk)
        chunk = carryover + (
            self._normalizer.normalize_str(raw_text) if self._normalizer else raw_text
        )
        return chunk, [piece for piece, _ in self._any_text.pre_tokenize_str(chunk)]


def _defer_unstable_pieces(chunk: str, pieces: list[str]) -> tuple[str, str]:
    """Pop trailing `pieces` that later text may change. Return their stable prefix and the text to split again."""
    start = end = len(chunk)
    while pieces and start > len(chunk) - _CONTEXT_LENGTH:
        piece = pieces.pop()
        start = chunk.rindex(piece, 0, start)
        end = start + len(piece)
    carryover_start = max(start, end - _CONTEXT_LENGTH)
    return chunk[start:carryover_start], chunk[carryover_start:]


def _get_split_pattern(pre_tokenizer: dict[str, Any] | None) -> str:
    match _get_stage_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return SPACED_WORD_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (WORD_SPLIT_PATTERN, SPACED_WORD_SPLIT_PATTERN):
            return pattern
    raise ValueError(
        "the tokenizer must split text by one of the two known patterns and then work on bytes"
    )


def _get_stage_steps(stage: dict[str, Any] | None, key: str) -> list[dict[str, Any]]:
    return stage.get(key, [stage]) if stage else []
