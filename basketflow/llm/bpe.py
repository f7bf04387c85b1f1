"""Byte-pair encoding (BPE) and decoding of a corpus without a shuffle. See `transducer` for the algorithm."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from basketflow.llm.tasks import Columns, make_arrow_udf, map_texts
from basketflow.llm.transducer import Decoder, Encoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Cache the lookup tables so that each worker reuses them across tasks.
_get_encoder = lru_cache(maxsize=1)(Encoder)
_get_decoder = lru_cache(maxsize=1)(Decoder)


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec that loads a JSON tokenizer file from the `tokenizers` library and matches that library's output."""

    tokenizer_json: Broadcast[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> BytePairCodec:
        """Load a local tokenizer file, by default from `$TOKENIZER_DIR`. Fail fast if it does not support streaming."""
        tokenizer_json = Path(
            path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        _get_encoder(tokenizer_json), _get_decoder(tokenizer_json)
        return cls(spark.sparkContext.broadcast(tokenizer_json))

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Replace `text` with `n_tokens` and `token_ids`. If `round_trip` is set, also add the `decoded` text.

        Token ids are packed as little-endian uint32, suitable for memory mapping. No special tokens are added, but any
        that appear in the text are recognized. Null text is treated as empty and has no tokens, and there is no length
        limit. Rows are encoded independently. Other columns pass through unless an output column has the same name.
        """
        schema = "n_tokens long, token_ids binary" + (
            ", decoded string" if round_trip else ""
        )
        passthrough_cols = [name for name in docs.columns if name.lower() != "text"]
        return map_texts(
            docs,
            lambda texts: self._encoded(texts, round_trip),
            schema,
            keep=passthrough_cols,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into a `decoded` text column. Null ids decode to an empty string."""

        def decode(token_ids: pa.Array) -> pa.Array:
            return pa.array(self._decoded(token_ids.to_pylist()), pa.string())

        return df.withColumn(
            "decoded", make_arrow_udf(df.sparkSession, decode, "string")("token_ids")
        )

    def _encoded(self, texts: pa.Array, round_trip: bool) -> Columns:
        encoder = _get_encoder(self.tokenizer_json.value)
        token_ids = [b"".join(encoder.encode(text)) for text in texts.to_pylist()]
        columns = {
            "n_tokens": [len(ids) // 4 for ids in token_ids],
            "token_ids": token_ids,
        }
        return (
            {**columns, "decoded": self._decoded(token_ids)} if round_trip else columns
        )

    def _decoded(self, token_ids: list[bytes | None]) -> list[str]:
        decoder = _get_decoder(self.tokenizer_json.value)
        return ["".join(decoder.decode(ids or b"")) for ids in token_ids]
