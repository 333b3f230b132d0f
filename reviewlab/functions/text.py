"""Text functions from Column to Column.

All patterns are Java regular expressions evaluated inside the JVM, so every function here
stays in whole-stage code generation. Python's Unicode-aware classes are spelled out
explicitly because Java's ``\\w``, ``\\s`` and ``\\d`` are ASCII-only:

* word character:  Unicode letters, numbers and ``_``
* white space:     Unicode separators plus the ASCII and C1 control white space
* decimal digit:   ``\\p{Nd}``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARS = r"\p{L}\p{N}_"
SPACE_CHARS = r"\p{Z}\t-\r\x{1c}-\x{1f}\x{85}"

WORD = f"[{WORD_CHARS}]"
NON_WORD = f"[^{WORD_CHARS}]"
WHITE = f"[{SPACE_CHARS}]"
NON_WHITE = f"[^{SPACE_CHARS}]"
DIGITS = r"\p{Nd}"

# Cues that introduce a numeric rating, as phrased by reviewers. Order does not matter for
# matching because the regex backtracks over the alternatives.
RATING_CUES = (
    "give it a",
    "rate",
    "rated",
    "score",
    "i give",
    "i give this",
    "its a",
    "it's a",
    "i rate",
    "rating",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_semicolons(c: Column | str) -> Column:
    """Remove the whole trailing run of ``;`` left by the raw file's header.

    ``\\z`` anchors at the very end, so a ``;`` before a final line break is kept.
    """
    return F.regexp_replace(_col(c), r";+\z", "")


def collapse_white(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITE + "+", " "))


def clean_text(c: Column | str, demojize=None) -> Column:
    """Bag-of-words cleaning.

    In order: lower-case, replace emoji by ``:name:`` (``demojize`` is a Column function,
    usually :meth:`reviewlab.functions.lexicon.EmojiLexicon.replace`), delete digit runs,
    delete everything but word characters, white space and ``!``, collapse white space and
    trim. Punctuation is deleted rather than spaced, so ``co-owners`` becomes ``coowners``.
    Null stays null.
    """
    t = F.lower(_col(c))
    if demojize is not None:
        t = demojize(t)
    t = F.regexp_replace(t, DIGITS + "+", "")
    t = F.regexp_replace(t, f"[^{WORD_CHARS}{SPACE_CHARS}!]", "")
    return collapse_white(t)


def light_clean_text(c: Column | str, demojize=None) -> Column:
    """Light cleaning for contextual models: emoji names and single spaces only."""
    t = _col(c)
    if demojize is not None:
        t = demojize(t)
    return collapse_white(t)


def has_number(c: Column | str) -> Column:
    """True when the text holds a Unicode decimal digit."""
    return _col(c).rlike(DIGITS)


def rating_number_pattern(cues=RATING_CUES) -> str:
    """Case-insensitive pattern for a 0-10 rating introduced by a cue or the text start.

    The cue must start at a word boundary; the number (``10`` or one digit) must end at one.
    At the text start no cue is needed, but then the number must be the first character.
    """
    alts = "|".join(_java_quote(q) for q in sorted(set(cues), key=lambda s: (-len(s), s)))
    return (
        f"(?i)(?:(?<!{WORD})(?:{alts}){WHITE}*|^)(?:10|[0-9])(?!{WORD})"
    )


def has_rating_number(c: Column | str, cues=RATING_CUES) -> Column:
    """True when a cue such as ``rated`` (or the text start) is followed by 0 to 10.

    Texts without a digit are told apart first, which spares them the search for cues.
    """
    return _col(c).rlike("[0-9]") & _col(c).rlike(rating_number_pattern(cues))


def white_tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, as an array (empty for '')."""
    return F.regexp_extract_all(_col(c), F.lit(f"({NON_WHITE}+)"), 1)


def word_runs(c: Column | str, min_len: int = 1) -> Column:
    """Lower-cased maximal runs of word characters of at least ``min_len`` characters.

    This is the tokenizer of the n-gram counters and vectorizers: a run shorter than
    ``min_len`` is skipped, it does not split its neighbours.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(f"({WORD}+)"), 1)
    if min_len <= 1:
        return runs
    return F.filter(runs, lambda t: F.length(t) >= min_len)


def space_tokens(c: Column | str) -> Column:
    """Split already-normalised text on single spaces ('' gives [''])."""
    return F.split(_col(c), " ")


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(c))


def n_white_tokens(c: Column | str) -> Column:
    """Number of maximal non-white-space runs; 0 for '' and null read as ''."""
    return F.size(white_tokens(F.coalesce(_col(c), F.lit(""))))


def adjacent_pairs(tokens: Column) -> Column:
    """Adjacent token pairs of one array, joined by a space (bigrams never span rows)."""
    n = F.size(tokens)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(
            F.slice(tokens, 1, n - 1),
            F.slice(tokens, 2, n - 1),
            lambda a, b: F.concat_ws(" ", a, b),
        )
    )


def adjacent_triples(tokens: Column) -> Column:
    """Adjacent token triples of one array, joined by single spaces."""
    n = F.size(tokens)
    return F.when(n < 3, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), n - 2),
            lambda i: F.concat_ws(
                " ", F.element_at(tokens, i), F.element_at(tokens, i + 1), F.element_at(tokens, i + 2)
            ),
        )
    )


def _java_quote(s: str) -> str:
    """Quote a literal for a Java regex."""
    return r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E"


java_quote = _java_quote
