"""SQL expression builders for text and spans. A span is a struct of `start` and exclusive `end`."""

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`.

    The optimizer may inline an ordinary column into a lambda, recomputing it for each element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def span(start: str, end: str) -> str:
    return f"named_struct('start', {start}, 'end', {end})"


def merge_spans(starts: str, ends: str) -> str:
    """Merge overlapping or adjacent spans, given as arrays of starts and ends, in sorted order."""
    merged_starts = "filter(_starts, (at, i) -> i = 0 OR at > get(_ends, i - 1))"
    merged_ends = "filter(_ends, (at, i) -> coalesce(at < get(_starts, i + 1), true))"
    merged_spans = (
        f"zip_with({merged_starts}, {merged_ends}, (a, b) -> {span('a', 'b')})"
    )
    return let(
        "_starts",
        f"sort_array({starts})",
        let("_ends", f"sort_array({ends})", merged_spans),
    )


def gaps(spans: str, length: str) -> str:
    """Return the gaps before, between and after sorted, non-overlapping spans."""
    starts = "concat(array(0), _spans.end)"
    ends = f"concat(_spans.start, array({length}))"
    return let(
        "_spans", spans, f"zip_with({starts}, {ends}, (a, b) -> {span('a', 'b')})"
    )


def substrings(text: str, spans: str) -> str:
    """Extract the substrings of `text` at the given code point spans.

    Slicing UTF-8 would rescan the text from the start for each span, so it is sliced as UTF-32. A
    byte order mark is prepended so that the decoder does not strip one that belongs to the text.
    """
    slice_expr = "substring(_wide, 4 * part.start + 1, 4 * (part.end - part.start))"
    substrings_expr = f"transform({spans}, part -> decode(concat(X'0000FEFF', {slice_expr}), 'UTF-32'))"
    return let("_wide", f"encode({text}, 'UTF-32')", substrings_expr)
