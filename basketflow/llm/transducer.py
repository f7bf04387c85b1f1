"""Streaming byte-pair encoding (BPE) transducer and the matching incremental decoder.

Later input can change how earlier input is merged, but only within a lookahead distance determined by the merge list
(Berglund and van der Merwe, 2023). Tokens before that lookahead are stable and can be emitted, so the encoder's memory
usage is independent of both text length and word length.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

from basketflow.llm.arrays import get_bytes_and_offsets
from basketflow.llm.pieces import PreTokenizer

CHUNK_CHARS = 1 << 16
_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_CHARS = 32


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, else the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and chr(byte) != " "
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of trailing symbols whose tokenization can still be changed by further input.

    Any token might start where the input seen so far ends. If a merge's right token is unstable, so are its left token
    and the merged token. Merges apply in order, so a single pass finds the maximum lookahead for each token.
    """
    lookahead_by_token: dict[str, int] = defaultdict(int)
    seen_operands: set[str] = set()
    for left, right in merges:
        seen_operands.update((left, right))
        if left + right in seen_operands:
            raise ValueError(
                f"{left + right!r} is used by a merge that comes before the one that makes it"
            )
        distance = lookahead_by_token[right] + len(left)
        for token in (left, left + right):
            lookahead_by_token[token] = max(lookahead_by_token[token], distance)
    return max(lookahead_by_token.values(), default=0)


class Encoder:
    """Encodes text as token ids, packed as little-endian 32-bit integers, according to a tokenizer file."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config.get("added_tokens") or []
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("the tokenizer must be a plain byte-pair model")
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must be matched as they are written")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]

        self.lookahead = required_lookahead(merges)
        self._window = 2 * (self.lookahead + max(map(len, vocabulary)))
        self._splitter = PreTokenizer(config, chunk_chars)
        self._special_ids = {
            token["content"]: _pack_ids([token["id"]]) for token in added_tokens
        }
        self._special = re.compile(
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._byte_ids = [vocabulary[symbol] for symbol in byte_alphabet()]
        self._last_byte_ids = [
            vocabulary[symbol + suffix] for symbol in byte_alphabet()
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = [vocabulary[left + right] for left, right in merges]
        self._sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._known = _TokenCache(self._finish)

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield chunks of packed token ids as soon as they are stable."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._encode_ordinary(text, start, special_match.start())
            yield self._special_ids[special_match[0]]
            start = special_match.end()
        yield from self._encode_ordinary(text, start, len(text))

    def _encode_ordinary(self, text: str, start: int, end: int) -> Iterator[bytes]:
        pending = None
        for pieces, partial_piece in self._splitter.pieces(text, start, end):
            if pending is not None and pieces:
                yield self._finish(pending + pieces.pop(0).encode())
                pending = None
            yield b"".join(map(self._known.__getitem__, pieces))
            if partial_piece:
                stable_ids, pending = self._advance(
                    (pending or b"") + partial_piece.encode()
                )
                yield stable_ids

    def _advance(self, symbols: bytes) -> tuple[bytes, bytes]:
        """Return the stable tokens of a partial piece and the remaining symbols, which fit in one window."""
        stable_ids, consumed = [], 0
        while len(symbols) - consumed > self._window:
            stable_end = consumed + self._window - self.lookahead
            for token in self._merged(
                [
                    self._byte_ids[byte]
                    for byte in symbols[consumed : consumed + self._window]
                ]
            ):
                if consumed + self._sizes[token] > stable_end:
                    break
                stable_ids.append(token)
                consumed += self._sizes[token]
        return _pack_ids(stable_ids), symbols[consumed:]

    def _finish(self, symbols: bytes) -> bytes:
        """Encode the symbols through the end of a piece, at which point all tokens are stable."""
        stable_ids, remaining = (
            self._advance(symbols) if len(symbols) > self._window else (b"", symbols)
        )
        tokens = [self._byte_ids[byte] for byte in remaining]
        tokens[-1] = self._last_byte_ids[remaining[-1]]
        return stable_ids + _pack_ids(self._merged(tokens))

    def _merged(self, tokens: list[int]) -> list[int]:
        """Repeatedly apply the lowest-ranked merge at its leftmost position until no merge applies."""
        get_rank = self._ranks.get
        merged_ids = self._results
        no_merge = len(self._results)
        ranks = [*map(get_rank, pairwise(tokens), repeat(no_merge)), no_merge]
        while (best_rank := min(ranks)) < no_merge:
            pos = ranks.index(best_rank)
            del tokens[pos], ranks[pos]
            tokens[pos] = merged_id = merged_ids[best_rank]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged_id), no_merge)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((merged_id, tokens[pos + 1]), no_merge)
        return tokens


class Decoder:
    """Decodes token ids back into text.

    If the tokenizer file specifies the byte-level decoder, tokens are mapped back to bytes. If it specifies no decoder,
    their vocabulary strings are joined with spaces. Unknown ids are skipped.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        decoder_type = (config.get("decoder") or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder_type} decoder is not supported")
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}

        def token_to_bytes(token: str) -> bytes:
            if decoder_type is None:
                return f" {token}".encode()
            return (
                bytes(map(symbol_to_byte.get, token))
                if symbol_to_byte.keys() >= set(token)
                else token.encode()
            )

        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config.get("added_tokens") or []
        }
        self._unknown = max(id_to_token) + 1
        self._bytes = pa.array(
            [
                token_to_bytes(id_to_token[n]) if n in id_to_token else b""
                for n in range(self._unknown + 1)
            ]
        )
        self._separator_size = int(decoder_type is None)

    def decode(
        self, packed_ids: bytes, chunk_tokens: int = CHUNK_CHARS
    ) -> Iterator[str]:
        """Yield the text in chunks, carrying over incomplete UTF-8 sequences. Invalid bytes become U+FFFD."""
        ids = np.frombuffer(packed_ids, "<u4")
        pending, skip = b"", self._separator_size
        for start in range(0, len(ids), chunk_tokens):
            data = get_bytes_and_offsets(
                self._bytes.take(
                    np.minimum(ids[start : start + chunk_tokens], self._unknown)
                )
            )[0]
            buffer = pending + data[skip:].tobytes()
            skip = 0 if len(data) else skip
            text, consumed = codecs.utf_8_decode(buffer, "replace", False)
            pending = buffer[consumed:]
            yield text
        yield pending.decode(errors="replace")


class _TokenCache(dict):
    """Caches the tokens of recently seen short pieces. The cache is cleared when it is full."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        tokens = self._encode(piece.encode())
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
