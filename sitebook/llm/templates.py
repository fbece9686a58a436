"""SQL expression builders for formatting and parsing conversations with chat templates."""

import re
from dataclasses import dataclass

from sitebook.llm.expressions import literal, substrings

# A literal backslash, escaped for use in regex patterns and replacement strings.
_BACKSLASH = r"\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `begin`, the role, `separator`, the text and `end`.

    To prevent injection, these delimiters and the `reserved` special tokens are escaped in roles
    and texts by inserting a backslash after their first character. An occurrence that already has
    backslashes there gets one more, so escaping is reversible and leaves all other text unchanged.
    """

    begin: str = "<s>"
    separator: str = "[SAYS]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        for i, token in enumerate(self.controls):
            other_tokens = self.controls[:i] + self.controls[i + 1 :]
            overlaps = token.startswith(other_tokens) or first_chars & set(token[1:])
            if len(token) < 2 or "\\" in token or overlaps:
                raise ValueError(
                    f"{token!r} is too short, has a backslash or overlaps a marker"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.separator, self.end, *self.reserved)

    def header(self, role: str) -> str:
        """Build SQL for the header that precedes the text of a turn."""
        return f"concat({literal(self.begin)}, {self.escape(role)}, {literal(self.separator)})"

    def escape(self, text: str) -> str:
        return f"regexp_replace({text}, {literal(self._opener)}, {literal('$1' + _BACKSLASH)})"

    def unescape(self, text: str) -> str:
        return f"regexp_replace({text}, {literal(self._opener + _BACKSLASH)}, '$1')"

    def read_turns(self, formatted: str) -> str:
        """Build SQL that parses a formatted conversation into each turn's original `role` and `text`."""
        turns = f"array_remove(split({formatted}, {literal(re.escape(self.end))}), '')"
        header = f"substring_index(turn, {literal(self.separator)}, 1)"
        role = self.unescape(f"substring({header}, {len(self.begin) + 1})")
        text = self.unescape(f"substring_index(turn, {literal(self.separator)}, -1)")
        return f"transform({turns}, turn -> struct({role} AS role, {text} AS text))"

    def read_spans(self, formatted: str, spans: str) -> str:
        """Build SQL that extracts and unescapes the given spans of a formatted conversation."""
        return f"transform({substrings(formatted, spans)}, text -> {self.unescape('text')})"

    @property
    def _opener(self) -> str:
        """A regex capturing the first character of a control token, escaped any number of times."""
        alternatives = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        # A lookahead on the first character skips plain text faster than trying each alternative.
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        return f"(?=[{first_chars}])({'|'.join(alternatives)})"
