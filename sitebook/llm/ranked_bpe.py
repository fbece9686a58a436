"""Byte-level BPE that reads tiktoken ranks files and matches tiktoken's output.

A ranks file has no explicit merge list. Two adjacent tokens can merge if their concatenation is a
token, and that token's id is the merge rank. Merging uses `rank_queue`, whose cost per byte does
not grow with word length, so minified code and base64 blobs need no special handling.
"""

import os
from base64 import b64decode
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from sitebook.llm.arrays import Ragged
from sitebook.llm.rank_queue import RankedPairs
from sitebook.llm.words import WordEncoder
from sitebook.llm.workers import replace_column


def encode_ranked(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Replace `text` with an array of token `ids`, encoding each word (see `words`) separately.

    There are no special tokens. Null and empty texts produce no ids, and invalid UTF-8 is replaced
    with U+FFFD. Text is never truncated; in addition to a text and its ids, a task uses about 70
    bytes of memory per byte of the longest word. Duplicate rows are preserved, and empty input
    gives empty output. Other columns pass through, except an existing `ids` column.

    The ranks file is read only on the driver. It defaults to byte_bpe_50k.tiktoken in the
    TOKENIZER_DIR directory.
    """
    # The broadcast holds only the vocabulary: a few megabytes, regardless of corpus size.
    vocab_bc = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))
    sanitized = docs.withColumn("text", make_valid_utf8("text"))
    return replace_column(
        sanitized, "text", "ids array<int>", lambda x: [vocab_bc.value.encode(x)]
    )


def decode_ranked(df: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Replace the `ids` array with its `decoded` bytes.

    The output is binary because a slice of a text's ids may end in the middle of a character. Null
    arrays and null ids decode to no bytes, and an id missing from the ranks file raises an error.
    Duplicate rows are preserved, and empty input gives empty output. Other columns pass through,
    except an existing `decoded` column.
    """
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(
        load_ranks(ranks_file).spellings
    )
    return replace_column(
        df, "ids", "decoded binary", lambda x: [ids_to_bytes(token_bytes_bc.value, x)]
    )


def load_ranks(ranks_file: str | None = None) -> "RankedVocabulary":
    """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
    path = ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return _parse_ranks(Path(path).read_bytes())


class RankedVocabulary:
    """A BPE vocabulary built from token `ranks`. It must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        if len(tokens) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError("every byte needs a rank, and no two tokens may share one")
        ids = np.arange(max(tokens) + 1)
        self.spellings = Ragged.of_binary(
            pa.array(map(tokens.get, ids.tolist()), pa.binary())
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = RankedPairs(
            *np.array(merges, np.int64).reshape(-1, 3).T, results=ids
        )
        # A word in the vocabulary encodes as one token, even if no merge sequence produces it.
        self._encoder = WordEncoder(self._merged, whole=ranks)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._encoder.encode(Ragged.of_binary(texts)).to_list()

    def _merged(self, words: Ragged) -> Ragged:
        return self._pairs.merge(Ragged(self._byte_ids[words.values], words.offsets))


def ids_to_bytes(token_bytes: Ragged, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    flat_ids = id_lists.flatten()
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ids = Ragged.of_lengths(flat_ids.fill_null(0).to_numpy(), lengths)
    if flat_ids.null_count:
        ids = ids.where(flat_ids.is_valid().to_numpy(zero_copy_only=False))
    if not np.isin(
        flat_ids.drop_null().unique(), np.flatnonzero(token_bytes.lengths)
    ).all():
        raise ValueError("some ids are not in the file of ranks")
    return ids.spelled(token_bytes).to_binary()


@lru_cache(maxsize=2)
def _parse_ranks(content: bytes) -> RankedVocabulary:
    lines = filter(None, map(bytes.split, content.splitlines()))
    return RankedVocabulary({b64decode(token): int(rank) for token, rank in lines})
