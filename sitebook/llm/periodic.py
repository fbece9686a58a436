"""Finding stretches in which a text repeats itself, such as a generator's loop or a stuck menu.

A run of period q needs a multiple of q words that equal the word q places on, so it cannot slip
between grid points that far apart. The grids of all periods together have O(n log n) points, the
harmonic sum. From each point, `extensions` tells in constant time how far the repetition goes.
Texts are independent of each other, so nothing is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitebook.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from sitebook.llm.extensions import LCEIndex
from sitebook.llm.workers import replace_column

POINTS_AT_ONCE = 1 << 18

_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def collapse_runs(docs: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Replace `text` by its `n_words`, its periodic `runs`, and the text with those `collapsed`.

    Words are parted by ASCII white space and compared exactly. A run is a stretch of at least
    `shortest` words that holds its smallest `period` at least `repeats` times and that no
    neighbouring word extends. It has the word number of its `start` and its `length` in words.
    Runs may overlap and nest; all are listed, by start and then by period. `collapsed` has the
    words that no run holds beyond its first period, joined by single spaces.

    Null, empty and blank texts have no words, no runs and an empty `collapsed`. A text of any
    length is searched whole, for periods of any length, with 30 to 70 bytes of memory a word.
    Repeated rows stay repeated, and an empty table stays empty. Other columns pass through, except
    those named like the three above.
    """
    if repeats < 2:
        raise ValueError(f"a run holds its period at least twice, not {repeats} times")
    texts = docs.withColumn("text", docs["text"].cast("string"))
    return replace_column(
        texts, "text", _RESULT_SCHEMA, partial(_collapse_batch, shortest, repeats)
    )


def find_runs(texts: Ragged, shortest: int, repeats: int) -> np.ndarray:
    """Three rows: the start in `texts.values`, the length and the period of all runs, in order."""
    # A number of its own after each text ends every extension there.
    stops = texts.values.max(initial=0) + 1 + np.arange(len(texts.starts))
    index = LCEIndex(np.insert(texts.values, texts.offsets[1:], stops))
    found = [np.zeros((3, 0), np.int64)]
    for text, period, step, point in _iter_grid_points(texts, shortest, repeats):
        ends, chosen = _ends(index, point + text, period, step)
        text = text[chosen]
        period = period[chosen]
        step = step[chosen]
        starts = _starts(index, texts.starts[text] + text, ends - step, ends, period)
        found.append(np.stack([starts - text, ends + period - starts, period]))
    runs = np.concatenate(found, axis=1)
    # A run is found again for multiples of its period, with the same start and length.
    runs = runs[:, np.lexsort([runs[2], runs[0]])]
    return runs[:, run_start_mask(runs[0]) | run_start_mask(runs[1])]


def _iter_grid_points(
    texts: Ragged, shortest: int, repeats: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """The text, period, step and position of all grid points, a bounded number at a time.

    The step is the fewest words in a row that equal the word one period on, in any run.
    """
    counts = texts.lengths // repeats
    text = np.repeat(np.arange(len(counts)), counts)
    period = concat_ranges(1, counts)
    step = np.maximum(shortest, repeats * period) - period
    firsts = lengths_to_offsets((texts.lengths[text] - period) // step)
    for start in range(0, firsts[-1], POINTS_AT_ONCE):
        number = np.arange(start, min(start + POINTS_AT_ONCE, firsts[-1]))
        grid = firsts.searchsorted(number, "right") - 1
        point = texts.starts[text[grid]] + (number - firsts[grid] + 1) * step[grid] - 1
        repeated = texts.values[point] == texts.values[point + period[grid]]
        grid = grid[repeated]
        yield text[grid], period[grid], step[grid], point[repeated]


def _ends(
    index: LCEIndex, point: np.ndarray, period: np.ndarray, step: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the repetitions of at least a step end, and which point is the last in each."""
    ends = point + index.lengths(point, point + period)
    (last,) = (ends <= point + step).nonzero()
    back = ends[last] - step[last]
    chosen = last[index.lengths(back, back + period[last]) >= step[last]]
    return ends[chosen], chosen


def _starts(
    index: LCEIndex,
    low: np.ndarray,
    high: np.ndarray,
    ends: np.ndarray,
    period: np.ndarray,
) -> np.ndarray:
    """Bisect for the first position from which a repetition lasts until its end."""
    while (low < high).any():
        middle = (low + high) // 2
        inside = middle + index.lengths(middle, middle + period) >= ends
        low = np.where(inside, low, middle + 1)
        high = np.where(inside, middle, high)
    return high


def _collapse_batch(shortest: int, repeats: int, column: pa.Array) -> list[pa.Array]:
    texts, vocabulary = _dictionary_encode_words(column)
    start, length, period = find_runs(texts, shortest, repeats)
    in_text = start - texts.offsets[texts.offsets.searchsorted(start, "right") - 1]
    runs = pa.StructArray.from_arrays(
        [in_text, length, period], ["start", "length", "period"]
    )
    covering = np.zeros(len(texts.values) + 1, np.int32)
    np.add.at(covering, start + period, 1)
    np.add.at(covering, start + length, -1)
    kept = texts.where(np.cumsum(covering[:-1], dtype=np.int32) == 0)
    return [
        texts.lengths,
        Ragged(runs, start.searchsorted(texts.offsets)).to_list(),
        pc.binary_join(
            Ragged(vocabulary.take(kept.values), kept.offsets).to_list(), " "
        ),
    ]


def _dictionary_encode_words(column: pa.Array) -> tuple[Ragged, pa.Array]:
    """The words of each text as numbers, and the word of each number."""
    parts = pc.ascii_split_whitespace(column.fill_null(""))
    coded = parts.flatten().dictionary_encode()
    texts = Ragged.of_lengths(
        coded.indices.to_numpy(), parts.value_lengths().to_numpy()
    )
    # White space at the edge of a text leaves an empty part.
    return (
        texts.where(texts.values != coded.dictionary.index("").as_py()),
        coded.dictionary,
    )
