r"""Pre-tokenization for byte-level BPE: split texts into words and encode each word.

Word boundaries match the standard regex, but are computed from adjacent character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from sitebook.llm.arrays import Ragged, concat_ranges

# Each worker caches tokens by word and resets the cache once either limit is exceeded.
REMEMBERED_WORDS = 400_000
_MAX_CACHED_TOKENS = 4_000_000

# Texts are processed in windows of this many bytes. A window grows only to fit a longer word.
WINDOW_BYTES = 3 << 20
# The pattern needs at most two characters (8 bytes) of lookahead to find the end of a word.
_LOOK_AHEAD = 8

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordEncoder:
    """Encode texts word by word, calling `tokenize` only for words that are not cached.

    Each word in `whole` maps to a single token. `special` is the subset of them that is split out
    even from the middle of another word.
    """

    def __init__(
        self,
        tokenize: Callable[[Ragged], Ragged],
        whole: Mapping[bytes, int],
        special: Collection[bytes] = (),
    ):
        self._tokens_of = tokenize
        self._whole = whole
        self._special = special
        self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the 32-bit token ids of each UTF-8 text."""
        values = bytearray()
        offsets = np.zeros_like(texts.offsets)
        start = 0
        for words in _iter_word_windows(texts, self._special):
            dict_encoded = words.to_binary().dictionary_encode()
            tokens = self._look_up(dict_encoded.dictionary).rows(
                dict_encoded.indices.to_numpy()
            )
            text_offsets = np.clip(texts.offsets - start, 0, len(words.values))
            offsets += tokens.offsets[words.offsets.searchsorted(text_offsets)]
            values += tokens.values.data
            start += len(words.values)
        return Ragged(np.frombuffer(values, np.int32), offsets)

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the tokens of the given distinct words, tokenizing and caching any misses."""
        num_cached = len(self._places) - len(self._whole)
        if (
            num_cached > REMEMBERED_WORDS
            or len(self._known.values) > _MAX_CACHED_TOKENS
        ):
            self._forget()
        keys = words.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._places.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._places) + np.arange(len(misses))
        tokens, offsets = self._tokens_of(Ragged.of_binary(words).rows(misses))
        self._known = self._known.followed_by(Ragged(tokens.astype(np.int32), offsets))
        self._places.update(zip(keys[misses], indices[misses].tolist()))
        return self._known.rows(indices)

    def _forget(self) -> None:
        self._places = {word: index for index, word in enumerate(self._whole)}
        ids = np.array(list(self._whole.values()), np.int32)
        self._known = Ragged(ids, np.arange(len(ids) + 1))


def _iter_word_windows(texts: Ragged, special: Collection[bytes]) -> Iterator[Ragged]:
    """Yield `split_words` output per window, deferring words near the end to the next window."""
    data, start, size = texts.values, 0, WINDOW_BYTES
    margin = _LOOK_AHEAD + max(map(len, special), default=0)
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        window = Ragged(data[start:end], np.clip(texts.offsets - start, 0, end - start))
        boundaries = split_words(window, special).offsets
        if end < len(data):
            boundaries = boundaries[boundaries <= end - start - margin]
        if len(boundaries) < 2:
            size *= 2
        else:
            yield Ragged(window.values[: boundaries[-1]], boundaries)
            start, size = start + boundaries[-1], WINDOW_BYTES


def split_words(texts: Ragged, special: Collection[bytes]) -> Ragged:
    """Split UTF-8 texts into words, in order. A `special` string is always a separate word."""
    data = texts.values
    # No word may span a hard boundary: the start or end of a text or special string.
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[texts.offsets] = True
    starts, ends = _find_occurrences(texts, special)
    hard_boundaries[starts] = hard_boundaries[ends] = True
    classes = _classify_bytes(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]
    _split_before_last_whitespace(data, classes == _SPACE, hard_boundaries, boundaries)
    _split_contractions(data, hard_boundaries, boundaries)
    boundaries[concat_ranges(starts + 1, ends - starts - 1)] = False
    return Ragged(data, np.flatnonzero(boundaries))


def _split_before_last_whitespace(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    hard_boundaries: np.ndarray,
    boundaries: np.ndarray,
) -> None:
    """Split off the last character of each whitespace run that precedes a word.

    An ASCII space is prepended to that word; any other whitespace becomes a separate word.
    """
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    is_final_space = is_run_end & (data[:-1] == 0x20)
    boundaries[:-2] |= is_final_space
    boundaries[1:-1] &= ~is_final_space
    other_positions = np.flatnonzero(is_run_end & ~is_final_space)
    for _ in range(3):
        other_positions -= data[other_positions] & 0xC0 == 0x80
    boundaries[other_positions] = True


def _split_contractions(
    data: np.ndarray, hard_boundaries: np.ndarray, boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True


def _find_occurrences(texts: Ragged, strings: Collection[bytes]) -> np.ndarray:
    """Return the start and end offsets of leftmost-longest matches of `strings` in the texts."""
    content, spans = texts.values.tobytes(), []
    if any(string in content for string in strings):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
        )
        for start, end in zip(texts.starts.tolist(), texts.offsets[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ascii_class_table()), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    code_points = data[lead_positions] & 0x7F >> sizes
    for offset in range(1, 4):
        longer = np.flatnonzero(sizes > offset)
        code_points[longer] = (
            code_points[longer] << 6 | data[lead_positions[longer] + offset] & 0x3F
        )
    class_table = np.bincount(code_points)
    distinct_points = np.flatnonzero(class_table)
    class_table[distinct_points] = [
        _classify_code_point(point) for point in distinct_points.tolist()
    ]
    classes[concat_ranges(lead_positions, sizes)] = np.repeat(
        class_table[code_points], sizes
    )
    return classes


@cache
def _ascii_class_table() -> bytes:
    return bytes(_classify_code_point(point) for point in range(128)).ljust(256, b"\0")


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point by probing the `ByteLevel` pre-tokenizer.

    Python's Unicode tables are a different version from the one tokenizer files assume.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenize(example + chr(point))) == 1:
            return char_class
    return _SPACE
