"""Text encoding and decoding with a byte-level BPE tokenizer.

Token ids are stored as binary, four little-endian bytes each. Training reads this format directly,
and Spark can slice, concatenate and hash it without Python.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from sitebook.llm.arrays import Ragged
from sitebook.llm.merges import MergeTable
from sitebook.llm.words import WordEncoder
from sitebook.llm.workers import replace_column

ID_TYPE = np.dtype("<u4")

# Tokenizer files map these bytes to the same code points, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace `text` with token `ids`, matching the tokenizers library (add_special_tokens=False).

    Special token strings in the text are encoded as those tokens. Null and empty texts yield no
    ids, and invalid UTF-8 is treated as U+FFFD. Long texts are processed in windows and never
    truncated. Rows are encoded independently, so duplicates are preserved and empty input produces
    empty output. Other columns pass through, except an existing `ids` column.

    The tokenizer file is read only on the driver. It defaults to byte_bpe_50k.json in the
    directory set by the TOKENIZER_DIR environment variable.
    """
    docs = docs.withColumn("text", make_valid_utf8("text"))
    # The broadcast size depends on the vocabulary (a few megabytes), not on the corpus.
    codec = docs.sparkSession.sparkContext.broadcast(load_codec(tokenizer_file))
    return replace_column(
        docs, "text", "ids binary", lambda texts: [codec.value.encode(texts)]
    )


def decode_ids(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace `ids` with the decoded `text`, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Duplicate rows are preserved and empty input produces empty output. Other columns pass through,
    except an existing `text` column.
    """
    codec = df.sparkSession.sparkContext.broadcast(load_codec(tokenizer_file))
    return replace_column(
        df, "ids", "text string", lambda ids: [codec.value.decode(ids)]
    )


def load_codec(tokenizer_file: str | None = None) -> "Codec":
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return _parse_codec(Path(path).read_bytes())


class Codec:
    """Encodes Arrow text columns as token ids and decodes them back."""

    def __init__(self, merges: MergeTable, special: dict[bytes, int]):
        self.merges = merges
        self._encoder = WordEncoder(merges.encode, whole=special, special=special)

    def encode(self, column: pa.Array) -> pa.Array:
        tokens, offsets = self._encoder.encode(Ragged.of_binary(column))
        return Ragged(tokens.view(ID_TYPE), offsets).to_binary()

    def decode(self, column: pa.Array) -> pa.Array:
        (ids, offsets), token_bytes = (
            Ragged.of_binary(column, ID_TYPE),
            self.merges.spellings,
        )
        if ids.max(initial=0) > (unknown_id := len(token_bytes.starts) - 1):
            ids = np.minimum(ids, unknown_id)
        texts = Ragged(ids, offsets).spelled(token_bytes).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


@lru_cache(maxsize=2)
def _parse_codec(content: bytes) -> Codec:
    config = json.loads(content)
    _validate_byte_level_bpe(config)
    vocabulary = config["model"]["vocab"]
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    special = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {token_id: token_bytes for token_bytes, token_id in special.items()}
    for token, token_id in vocabulary.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token.translate(code_point_to_byte).encode(
                "latin-1"
            )
    # Append an empty sentinel token to represent all unknown ids.
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
    ]
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    return Codec(MergeTable(tokens, merges), special)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without normalization is supported")
