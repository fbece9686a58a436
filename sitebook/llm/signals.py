"""Counts that tell prose from junk, computed within each row by built-in functions alone."""

from pyspark.sql import DataFrame

from sitebook.llm.expressions import WHITESPACE_CHARS, let, literal

# A power of two, as windows are hashed by doubling.
REPEAT_WINDOW = 8


def text_signals(rows: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept`, followed by counts over the whole `text`. A null text is empty.

    Words are parted by ASCII white space, and lines count only if they have a word.

    - `n_words`, `word_chars`: the words and their code points;
    - `n_symbols`, `n_capitals`, `n_marks`: characters of `#*$%&|<>`, capital letters, `!` and `?`;
    - `n_lines`, `n_dup_lines`: the lines, and those equal to an earlier one;
    - `n_repeat_words`: words in a window of eight that the text has more than once;
    - `n_stutters`: words equal to the word before.
    """
    words = f"array_remove(split(text, {literal(f'[{WHITESPACE_CHARS}]')}), '')"
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {literal(f'[^{WHITESPACE_CHARS}]')})"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"length({_keep_chars('striking', '#*$%&|<>')})",
        "n_capitals": "length({})".format(_keep_chars("striking", r"\p{Lu}")),
        "n_marks": f"length({_keep_chars('striking', '!?')})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF({_has_duplicate_window_hash()}, {_count_repeated_words()}, 0)",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    parts = rows.selectExpr(*kept, "coalesce(text, '') AS text").selectExpr(
        *kept,
        f"{words} AS words",
        f"{lines} AS lines",
        # One pass over the text leaves little for the three counts of characters.
        "regexp_replace(text, '[a-z ]+', '') AS striking",
    )
    return parts.selectExpr(
        *kept, *(f"BIGINT({sql}) AS {name}" for name, sql in counts.items())
    )


def _keep_chars(text: str, characters: str) -> str:
    return f"regexp_replace({text}, {literal(f'[^{characters}]+')}, '')"


def _has_duplicate_window_hash() -> str:
    """Whether two windows have the same hash. Most texts are cleared by this alone."""
    hashes, covered = "words", 1
    while covered < REPEAT_WINDOW:
        name = f"_of_{covered}"
        later = f"slice({name}, {covered + 1}, size({name}))"
        hashes = let(
            name, hashes, f"zip_with({name}, {later}, (a, b) -> xxhash64(a, b))"
        )
        covered *= 2
    windows = f"size(words) - {REPEAT_WINDOW - 1}"
    return f"{windows} > 1 AND size(array_distinct(slice({hashes}, 1, {windows}))) < {windows}"


def _count_repeated_words() -> str:
    """Sort the windows by their text, take those equal to a neighbour, and measure their union."""
    window = (
        f"struct(concat_ws(' ', slice(words, at, {REPEAT_WINDOW})) AS text, at AS at)"
    )
    windows = (
        f"transform(sequence(1, size(words) - {REPEAT_WINDOW - 1}), at -> {window})"
    )
    twin = "w.text = get(_sorted, i - 1).text OR w.text = get(_sorted, i + 1).text"
    starts = let(
        "_sorted", f"sort_array({windows})", f"filter(_sorted, (w, i) -> {twin}).at"
    )
    fresh = f"transform(_starts, (at, i) -> least({REPEAT_WINDOW}, get(_starts, i + 1) - at))"
    return let(
        "_starts",
        f"sort_array({starts})",
        f"aggregate({fresh}, 0, (sum, n) -> sum + n)",
    )
