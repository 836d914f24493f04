"""Text expressions: ASCII case mapping, tokens and whole-word patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A mention must not touch a Unicode letter, digit or underscore on either side.
WORD_CHAR = r"[\p{L}\p{N}_]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ascii_lower_text(text: str) -> str:
    """Python-side twin of ``ascii_lower`` for parameters."""
    return text.translate(str.maketrans(_UPPER, _LOWER))


def ascii_lower(col: Column | str) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(_c(col), _UPPER, _LOWER)


def ascii_upper(col: Column | str) -> Column:
    return F.translate(_c(col), _LOWER, _UPPER)


def fold_case(col: Column | str) -> Column:
    """One form for all case variants of a text, final sigma included."""
    return F.translate(F.lower(_c(col)), "ς", "σ")


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only ' ')."""
    return F.regexp_replace(_c(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def lexicon_tokens(col: Column | str) -> Column:
    """Words for lexicon lookup: maximal runs of ASCII letters, lower-cased.

    Digits, punctuation and non-ASCII letters all separate words.
    """
    return F.regexp_extract_all(ascii_lower(col), F.lit("[a-z]+"), 0)


def escape_literal(text: str) -> str:
    """Escape a string so that a Java regular expression matches it literally.

    A backslash before any non-alphanumeric character is always a literal in
    Java patterns, so escaping all of them is safe.
    """
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def _same_case(char: str) -> str:
    """One character for all its case variants, as Java compares them."""
    for variant in (char.upper(), char.lower()):
        char = variant if len(variant) == 1 else char
    return char


def _alternatives(entries: list[str], at: int = 0) -> str:
    """The entries as a prefix tree, so a position is tried against few of them.

    Entries that can match at one position share all characters up to the end of the
    shorter one.  While every entry goes on, they can be split by their next character;
    from the end of one on, they stay in the given order.
    """
    if len(entries) == 1 or any(len(entry) <= at for entry in entries):
        return "|".join(escape_literal(entry[at:]) for entry in entries)
    groups: dict[str, list[str]] = {}
    for entry in entries:
        groups.setdefault(_same_case(entry[at]), []).append(entry)
    return "|".join(
        escape_literal(group[0][at]) + f"(?:{_alternatives(group, at + 1)})"
        if len({entry[at] for entry in group}) == 1
        else "|".join(escape_literal(entry[at:]) for entry in group)
        for group in groups.values())


def whole_word_pattern(entries: list[str], ignore_case: bool = False) -> str:
    """One alternation that finds any entry as a whole word.

    Alternatives are tried in the given order, so where several entries match
    at one position the earliest wins, and matching resumes after the match,
    so matches never overlap.  With ``ignore_case`` the comparison uses
    Unicode case folding.
    """
    if not entries:
        # Matches nothing: a lookahead that can never hold.
        return "(?!)"
    body = _alternatives(entries)
    if ignore_case:
        return f"(?iu)(?<!{WORD_CHAR})(?:{body})(?!{WORD_CHAR})"
    # Case-sensitive entries can only start with one of a few characters;
    # checking that first lets the matcher skip most positions cheaply.
    first = "".join(sorted({escape_literal(e[0]) for e in entries if e}))
    return f"(?=[{first}])(?<!{WORD_CHAR})(?:{body})(?!{WORD_CHAR})"
