"""Text patterns and cleaning chains as native Spark column expressions.

Everything here compiles to JVM regular expressions and array functions, so it
runs inside the executors' generated code paths with no Python per row.

Java's ``\\w``, ``\\s`` and ``\\b`` are ASCII-only, so word characters and white
space are spelled out: a word character is a Unicode letter, a decimal digit
or ``_``; white space is the set that Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}_]"
NON_WORD = r"[^\p{L}\p{Nd}_]"
_WS_CHARS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS = f"[{_WS_CHARS}]"
NON_WS = f"[^{_WS_CHARS}]"

HASHTAG = "#" + WORD + "+"
MENTION = "@" + WORD + "+"
# On ingest-cleaned (ASCII) text a bare '#' or '@' also counts.
ASCII_HASHTAG = "#[A-Za-z0-9_]*"
ASCII_MENTION = "@[A-Za-z0-9_]*"

URL_PREFIXED = r"(?:www\.|https?://)" + NON_WS + "+"
# Anchored at the start of a word and possessive, so a long word is scanned
# once instead of once per starting position; the matches are unchanged.
URL_SCHEME = f"(?<!{WORD}){WORD}++://{NON_WS}+"
HTML_TAG = r"<[^\n]*?>"
EMAIL = r"(?<![A-Za-z0-9_.\-])[A-Za-z0-9_.\-]++@[A-Za-z0-9_.\-]+"
# A whole word followed by one or more copies of itself, each after one space.
# Possessive, as no part of a word can stand before a space.
REPEATED_WORD = f"(?<!{WORD})({WORD}++)( \\1(?!{WORD}))++"
# Mentions, hashtags and whatever else lies between two words.
BETWEEN_WORDS = f"(?:[@#]{WORD}*+|{NON_WORD})++"
SINGLE_LETTER = WS + "[a-zA-Z]" + WS
LEADING_NON_LETTER = "^[^a-zA-Z]"
NOT_ALNUM_SPACE_TAB = "[^0-9A-Za-z \t]"
# ASCII characters other than letters, digits, space and tab.
ASCII_SYMBOLS = "".join(chr(i) for i in range(128)
                        if not (chr(i).isascii() and chr(i).isalnum()) and chr(i) not in " \t")

# Contractions expanded by keyword cleaning, in the order they are applied.
CONTRACTIONS = [
    ("won't", "will not"), ("can't", "can not"), ("n't", " not"), ("'re", " are"),
    ("'s", " is"), ("'d", " would"), ("'ll", " will"), ("'t", " not"),
    ("'ve", " have"), ("'m", " am"),
]


def rr(col: Column, pattern: str, replacement: str = " ") -> Column:
    return F.regexp_replace(col, F.lit(pattern), F.lit(replacement))


def extract_all(col: Column, pattern: str) -> Column:
    """All matches of ``pattern``, in order; null text gives null."""
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def split_ws(col: Column) -> Column:
    """Split on runs of white space, like ``str.split()`` with no argument."""
    return extract_all(col, NON_WS + "+")


def split_spaces(col: Column) -> Column:
    """``split_ws`` for text whose only white space is the space."""
    return F.filter(F.split(col, " "), lambda word: word != "")


def hashtags(col: Column) -> Column:
    return extract_all(col, HASHTAG)


def mentions(col: Column) -> Column:
    return extract_all(col, MENTION)


def ingest_clean(col: Column) -> Column:
    """Ingest cleaning; keeps '#' and '@' for the activity figures.

    Deletes non-ASCII, lowercases, turns "n't" into ' not', and blanks URLs,
    HTML tags, e-mail addresses, digit runs with their surrounding white
    space, white-space runs and '&amp'. No trimming.
    """
    c = rr(col, r"[^\x00-\x7F]", "")
    c = F.lower(c)
    c = F.replace(c, F.lit("n't"), F.lit(" not"))
    c = rr(c, URL_PREFIXED)
    c = rr(c, HTML_TAG)
    c = rr(c, EMAIL)
    c = rr(c, WS + r"*\d+" + WS + "*")
    c = rr(c, WS + "+")
    return F.replace(c, F.lit("&amp"), F.lit(" "))


def standard_noise(col: Column) -> Column:
    """Standard cleaning up to the split: lowercase; blank mentions, hashtags
    and non-word runs; blank a leading non-letter; collapse repeated words;
    drop single letters between white space."""
    c = rr(F.lower(col), BETWEEN_WORDS)
    c = rr(c, LEADING_NON_LETTER)
    c = rr(c, REPEATED_WORD, "$1")
    return rr(c, " [a-zA-Z] ")


def stemmed_noise(col: Column) -> Column:
    """Stemmed cleaning up to the split: blank mentions (hashtag words and
    digits stay), a leading non-letter, single letters, URLs and anything but
    ASCII letters, digits, space and tab; then lowercase."""
    c = rr(col, MENTION)
    c = rr(c, LEADING_NON_LETTER)
    c = rr(c, SINGLE_LETTER)
    return F.lower(blank_urls_and_symbols(c))


def keyword_noise(col: Column) -> Column:
    """Keyword cleaning up to the split: lowercase, expand contractions, then
    the standard noise steps plus digit runs and non-alphanumerics."""
    c = F.lower(col)
    for old, new in CONTRACTIONS:
        c = F.replace(c, F.lit(old), F.lit(new))
    c = rr(c, f"[@#]{WORD}*+")
    c = rr(c, WS + r"*+\p{Nd}++" + WS)
    c = rr(c, NON_WORD + "+")
    c = rr(c, LEADING_NON_LETTER)
    c = rr(c, REPEATED_WORD, "$1")
    c = rr(c, SINGLE_LETTER)
    return blank_urls_and_symbols(c)


def blank_urls_and_symbols(col: Column) -> Column:
    """Blank scheme URLs and every character other than ASCII letters,
    digits, space and tab.

    Same result as one left-to-right pass of ``URL_SCHEME|[^0-9A-Za-z \t]``:
    a URL can only start at a word start, which a one-character match never
    skips. URLs go first, then ASCII symbols through one ``translate`` and
    the remaining non-ASCII characters through a rarely matching regex,
    instead of a regex match per punctuation mark.
    """
    c = rr(col, URL_SCHEME)
    c = F.translate(c, ASCII_SYMBOLS, " " * len(ASCII_SYMBOLS))
    return rr(c, r"[^\x00-\x7F]")


def location_label(col: Column) -> Column:
    """Missing or empty location becomes 'Not specified'; others lowercase."""
    return F.when(F.coalesce(col, F.lit("")) == "", F.lit("Not specified")).otherwise(F.lower(col))


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, whatever the session zone,
    for day and hour keys."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_day(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour of an instant, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
