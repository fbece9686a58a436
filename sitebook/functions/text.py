"""Text matching and normalisation."""

from string import ascii_lowercase, ascii_uppercase


def empty_to_null(text: str) -> str:
    """Convert an empty string to null. Whitespace-only strings are preserved."""
    return f"IF({text} = '', NULL, {text})"


def matches(text: str, pattern: str) -> str:
    """Test whether the regex matches anywhere in the text. Anchor it for a full match."""
    return f"{text} RLIKE r'{pattern}'"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only, so homoglyphs such as the Kelvin sign remain distinct."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def trim_and_lower(text: str) -> str:
    """Trim spaces and apply Unicode lowercasing, preserving accents and normalisation form."""
    return f"lower(trim({text}))"
