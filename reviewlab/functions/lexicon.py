"""Lexicon lookups compiled into Column expressions.

Lexicons (emoji names, word lists, lemmas, valence, phrase rules, token vectors) are reference
tables that don't grow with the reviews. A lookup against them is compiled into the plan,
which keeps the work row-local: no shuffle, no join, no Python. Entries are spread over many
small maps by the key's checksum, so a lookup takes the same time however long the lexicon is.
Tables that grow with the corpus, such as spelling suggestions, are joined instead.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.text import java_quote

# Marker that brackets regex matches before splitting; a Unicode noncharacter never found
# in interchanged text.
_MARK = "﷐"


class Lookup:
    """A lexicon as a constant of the plan: many small maps, chosen by the key's CRC-32."""

    def __init__(self, pairs, value_type: str = "string"):
        pairs = list(pairs)
        self._size = max(1, len(pairs) // 2)
        maps: list[dict] = [{} for _ in range(self._size)]
        for key, value in pairs:
            maps[zlib.crc32(key.encode()) % self._size][key] = value
        self._maps = F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), f"array<map<string,{value_type}>>")

    def get(self, key: Column) -> Column:
        """The key's value, or null if it isn't listed."""
        return F.try_element_at(F.get(self._maps, F.crc32(key.cast("binary")) % self._size), key)

    def has(self, key: Column) -> Column:
        """Whether the key is listed (false for null)."""
        return F.coalesce(self.get(key).isNotNull(), F.lit(False))


def word_set(words) -> Lookup:
    return Lookup(((w, True) for w in set(words)), "boolean")


@dataclass(frozen=True)
class EmojiLexicon:
    """Emoji sequences and their names, applied by a longest-match left-to-right scan."""

    entries: tuple  # ((sequence, name), ...), sequences distinct

    @classmethod
    def from_table(cls, emoji_names: DataFrame) -> "EmojiLexicon":
        """Distinct (sequence, name) rows; a sequence with two names keeps the smaller."""
        df = (
            emoji_names.where(F.col("sequence").isNotNull() & (F.col("sequence") != "") & F.col("name").isNotNull())
            .groupBy("sequence")
            .agg(F.min("name").alias("name"))
        )
        rows = df.collect()
        return cls(tuple(sorted((r["sequence"], r["name"]) for r in rows)))

    @property
    def pattern(self) -> str | None:
        if not self.entries:
            return None
        # Longest first: Java tries alternatives in order, so the first alternative that
        # matches at a position is the longest listed sequence starting there.
        # The range of first characters spares most positions of a text the alternatives.
        seqs = sorted((s for s, _ in self.entries), key=lambda s: (-len(s), s))
        first = [ord(s[0]) for s in seqs]
        return f"(?=[\\x{{{min(first):x}}}-\\x{{{max(first):x}}}])(" + "|".join(java_quote(s) for s in seqs) + ")"

    def contains(self, c: Column) -> Column:
        """True when the text contains any listed sequence (null text gives null)."""
        if not self.entries:
            return F.when(c.isNotNull(), F.lit(False))
        return c.rlike(self.pattern)

    def replace(self, c: Column) -> Column:
        """Replace each listed sequence by ``:name:`` scanning left to right, longest first.

        The regex engine performs the scan: every match is bracketed by a marker, the text is
        split on the marker so that matches land on odd positions, and each match is mapped
        to its name through a literal map.
        """
        if not self.entries:
            return c
        names = Lookup(self.entries)
        marked = F.regexp_replace(c, self.pattern, _MARK + "$1" + _MARK)
        parts = F.split(marked, _MARK)
        swapped = F.transform(
            parts,
            lambda p, i: F.when(i % 2 == 1, F.concat(F.lit(":"), names.get(p), F.lit(":"))).otherwise(p),
        )
        return F.when(c.rlike(self.pattern), F.array_join(swapped, "")).otherwise(c)


def word_list(word_lists: DataFrame, name: str) -> list[str]:
    """Distinct trimmed entries of one list of ``word_lists`` (case kept)."""
    df = (
        word_lists.where(F.col("list_name") == name)
        .select(F.trim(F.col("word")).alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
    )
    return sorted(r["word"] for r in df.collect())
