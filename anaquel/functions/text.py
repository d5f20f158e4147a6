"""String validation and normalization. Every function takes and returns SQL expression strings."""

from anaquel.functions.sql import literal

WHITESPACE = " \t\r\n"

# A lossy encoding conversion replaces an accented letter with a question mark, so look for one next to a letter.
LOST_ACCENT_PATTERN = r"[A-Za-z]\?|\?[A-Za-z]"

_INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_OBJECT_ID_PATTERN = r"\A[0-9a-fA-F]{24}\z"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` matches a rule's regex. ``$`` allows a trailing line feed but not a carriage return."""
    return f"({text} RLIKE {literal('(?d)' + pattern)})"


def is_instant(text: str) -> str:
    """Check whether `text` is a valid yyyy-MM-ddTHH:mm:ssZ UTC timestamp, regardless of the session time zone."""
    return f"({matches(text, _INSTANT_PATTERN)} AND try_cast({instant_to_date(text)} AS date) IS NOT NULL)"


def instant_to_date(text: str) -> str:
    """Extract the UTC date of an instant as a yyyy-MM-dd string."""
    return f"substring_index({text}, 'T', 1)"


def is_object_id(text: str) -> str:
    return matches(text, _OBJECT_ID_PATTERN)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks from `text`."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def remove_chars(text: str, characters: str) -> str:
    """Remove every occurrence of each of `characters` from `text`."""
    return f"translate({text}, {literal(characters)}, '')"


def ascii_upper(text: str, also: str = "") -> str:
    """Uppercase a to z and the letters in `also`, leaving all other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz" + also
    return f"translate({text}, {literal(letters)}, {literal(letters.upper())})"


def replace_pattern(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def normalize_text(text: str) -> str:
    """Normalize `text` for comparison: lowercase, strip accents, convert full-width digits and collapse whitespace."""
    transliterated = (
        f"translate(lower({text}), 'áéíóúüñ０１２３４５６７８９', 'aeiouun0123456789')"
    )
    return strip_whitespace(
        replace_pattern(replace_pattern(transliterated, r"\p{M}"), r"[\s\p{Z}]+", " ")
    )


def spanish_phonetic_key(normalized_text: str) -> str:
    """Build a phonetic key for a normalized Spanish name, so that Ynez and Inés, or Bázquez and Vásquez, match."""
    phonetic_key = normalized_text
    for pattern, replacement in (
        ("(?<!c)h", ""),
        ("ll", "y"),
        ("c(?=[ei])", "s"),
        ("g(?=[ei])", "j"),
        ("qu", "k"),
    ):
        phonetic_key = replace_pattern(phonetic_key, pattern, replacement)
    return f"translate({phonetic_key}, 'cvyz', 'kbis')"
