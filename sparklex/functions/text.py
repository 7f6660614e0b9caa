"""Column functions for cleaning Malay news text and lexicon strings.

Every function maps a ``Column`` to a ``Column`` built from Spark's own
expressions (Java regular expressions), so the whole cleaning chain runs
inside whole-stage code generation with no Python worker.

Java regex notes: ``\\s`` is ASCII whitespace, and look-arounds in
``regexp_replace`` see the original input, so "judged before this step"
rules are expressed with look-behind/look-ahead rather than sequential passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as part of a word when deciding whether a character
# stands alone: Unicode letters, combining marks, decimal digits, underscore.
WORD_CLASS = r"\p{L}\p{M}\p{Nd}_"
ASCII_WORD_CLASS = "A-Za-z0-9_"

# Punctuation blanked by the delimiter step: ! " $ & ' ( ) , . / : ; < > ? @ [ ] { | }
# and the four curly quotes.
DEFAULT_DELIMITERS = "!\"$&'(),./:;<>?@[]{|}‘’“”"

# Delimiters blanked only where they stand loose (hyphen and apostrophe).
DEFAULT_LOOSE_DELIMITERS = "-'"

# Ordinal prefix whose hyphen is dropped ("ke-dua" -> "kedua").
DEFAULT_PREFIX = "ke-"

# Unicode whitespace as Python's str.isspace sees it, written for Java regex:
# ASCII whitespace, separators (Z), the information separators and NEL.
UNICODE_SPACE = r"\s\p{Z}\x1c-\x1f\x85"


def _char_class(chars: str) -> str:
    """A Java regex character class matching exactly the given characters."""
    return "[" + "".join("\\" + c if not c.isalnum() else c for c in chars) + "]"


def _literal(text: str) -> str:
    """Quote a literal for a Java regex."""
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def lowercase(c: Column) -> Column:
    return F.lower(c)


def blank_single_chars_and_delimiters(c: Column, delimiters: str = DEFAULT_DELIMITERS) -> Column:
    """A lone ASCII letter or underscore, an ASCII digit and each character of
    ``delimiters`` (taken literally) become a space.

    "Lone" means no Unicode letter, mark, underscore or decimal digit on either
    side. ASCII digits don't count, since they are blanked anyway; a hyphen is a
    boundary, so ``e-mel`` loses its ``e``.
    """
    # What follows a letter is looked at first: in most places it is a letter.
    word = r"[a-zA-Z_\p{L}\p{M}[\p{Nd}&&[^0-9]]]"
    return F.regexp_replace(c, rf"[a-zA-Z_](?!{word})(?<!{word}.)|{_char_class('0123456789' + delimiters)}", " ")


def blank_parentheticals_and_ends(c: Column, delimiters: str = DEFAULT_LOOSE_DELIMITERS) -> Column:
    """From ``(`` to the next ``)`` becomes one space (spans lines, no nesting); so
    does a loose delimiter at either end of the text."""
    cls = _char_class(delimiters)
    # One set of characters comes first, so that the rest is looked at only there.
    pattern = rf"{_char_class('(' + delimiters)}(?:(?<=\()[^)]*\)|(?<=\A{cls})|(?<={cls})\z)"
    return F.regexp_replace(c, pattern, " ")


def blank_loose_delimiters(c: Column, delimiters: str = DEFAULT_LOOSE_DELIMITERS, ends: bool = True) -> Column:
    """Blank a delimiter with no ASCII word character on either side and, with
    ``ends``, one at either end of the text. ``mana-mana`` and ``covid-`` keep
    their hyphen."""
    cls = _char_class(delimiters)
    # The delimiter comes first, so that what surrounds it is looked at only there.
    at_end = rf"\z|(?<=\A{cls})|" if ends else ""
    pattern = rf"{cls}(?:{at_end}(?<![{ASCII_WORD_CLASS}]{cls})(?![{ASCII_WORD_CLASS}]))"
    return F.regexp_replace(c, pattern, " ")


def fuse_prefix(c: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Drop the hyphen of a word-initial prefix (case-sensitive)."""
    pattern = f"{_literal(prefix)}(?<![{WORD_CLASS}]{_literal(prefix)})"
    return F.regexp_replace(c, pattern, prefix.replace("-", ""))


def normalize_spaces(c: Column) -> Column:
    """Collapse ASCII whitespace runs to one space and trim the ends."""
    # A single space stays as it is; most are, and replacing them takes time.
    return F.trim(F.regexp_replace(c, r"\s(?:\s+|(?<! ))", " "))


def clean_text(
    c: Column,
    lower: bool = True,
    delimiters: str = DEFAULT_DELIMITERS,
    loose_delimiters: str = DEFAULT_LOOSE_DELIMITERS,
    prefix: str = DEFAULT_PREFIX,
) -> Column:
    """The eight cleaning rules in order: digits, case, lone characters,
    parentheticals, delimiters, loose delimiters, prefix, spaces.

    Only parentheticals and the ends of the text reach across spaces, so they go
    first. The other rules look no further than the next space and leave plain
    words, which are most of a text, as they are; they run on the rest alone."""
    if lower:
        c = lowercase(c)
    pieces = F.split(blank_parentheticals_and_ends(c, loose_delimiters), " ")

    def clean_piece(piece: Column) -> Column:
        cleaned = blank_single_chars_and_delimiters(piece, delimiters)
        cleaned = fuse_prefix(blank_loose_delimiters(cleaned, loose_delimiters, ends=False), prefix)
        return F.when(piece.rlike(r"\A[a-zA-Z]{2,}\z"), piece).otherwise(normalize_spaces(cleaned))

    return F.array_join(F.filter(F.transform(pieces, clean_piece), lambda piece: piece != ""), " ")


def clean_definition(c: Column) -> Column:
    """Clean dictionary definition text.

    Deletes Arabic-script (Jawi) blocks U+0600-06FF and U+0750-077F, then every
    character that is not a letter, number, ``_``, whitespace or one of
    ``[ ] . : ~ -``, then strips whitespace at both ends.
    """
    c = F.regexp_replace(c, r"[\u0600-\u06FF\u0750-\u077F]", "")
    c = F.regexp_replace(c, rf"[^\p{{L}}\p{{N}}_{UNICODE_SPACE}\[\].:~\-]", "")
    return strip_whitespace(c)


def strip_whitespace(c: Column) -> Column:
    """Strip Unicode whitespace at both ends (``trim`` strips only spaces)."""
    return F.regexp_replace(c, rf"\A[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+\z", "")


def clean_headword(c: Column) -> Column:
    """Delete Unicode decimal digits (leaving no space) and strip the ends."""
    return strip_whitespace(F.regexp_replace(c, r"\p{Nd}+", ""))


def title_case(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased: ``ASEAN`` -> ``Asean``."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def key_stem(c: Column) -> Column:
    """Short key stem: null for '', the word itself up to 3 characters, else the
    first character plus the rest without lower-case a, e, i, o, u."""
    rest = F.translate(F.substring(c, 2, 1 << 30), "aeiou", "")
    return (
        F.when(c == "", F.lit(None).cast("string"))
        .when(F.char_length(c) <= 3, c)
        .otherwise(F.concat(F.substring(c, 1, 1), rest))
    )


def strip_trailing(c: Column, chars: str) -> Column:
    """Remove a trailing run of the given characters."""
    return F.regexp_replace(c, _char_class(chars) + r"+\z", "")
