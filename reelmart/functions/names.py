"""Normalize personal names for matching regardless of case, accents, punctuation and script."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
    str_to_map,
    transform,
    translate,
    when,
)

from reelmart.functions._column import ColumnOrName

# Common transliterations of Cyrillic and Greek letters, and of Latin letters with no ASCII base.
BASE_TRANSLITERATIONS = """
    а:a б:b в:v г:g д:d е:e ж:zh з:z и:i й:i к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f х:kh
    ц:ts ч:ch ш:sh щ:shch ъ: ы:y ь: э:e ю:yu я:ya є:ye і:i ґ:g
    α:a β:v γ:g δ:d ε:e ζ:z η:i θ:th ι:i κ:k λ:l μ:m ν:n ξ:x ο:o π:p ρ:r σ:s ς:s τ:t υ:y φ:f
    χ:ch ψ:ps ω:o
    ß:ss æ:ae ð:d þ:th ı:i œ:oe
"""

# Overrides for kana whose Hepburn romanization differs from their Unicode name.
HEPBURN = {
    "si": "shi",
    "ti": "chi",
    "tu": "tsu",
    "hu": "fu",
    "zi": "ji",
    "di": "ji",
    "du": "zu",
}

# Marks a small kana, which replaces the preceding vowel: ヴ (vu) and ェ give 've'.
_SMALL_KANA_MARKER = "<"


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase Latin letters and digits. Unsupported scripts pass through."""
    mapping = _build_transliterations()
    char_map = {letter: latin for letter, latin in mapping.items() if len(latin) == 1}
    entries = ",".join(
        f"{letter}:{latin}" for letter, latin in mapping.items() if len(latin) != 1
    )

    text = translate(lower(name), "".join(char_map), "".join(char_map.values()))
    lookup = str_to_map(lit(entries))
    transliterated = array_join(
        transform(split(text, ""), lambda letter: coalesce(lookup[letter], letter)), ""
    )
    # Most names are ASCII at this point and skip the per-character lookup.
    latin = when(text.rlike(r"[^\x00-\x7f]"), transliterated).otherwise(text)
    return regexp_replace(latin, rf"[aiueo]{_SMALL_KANA_MARKER}|[^\p{{L}}\p{{N}}]", "")


@cache
def _build_transliterations() -> dict[str, str]:
    """Extend the base transliterations with accented letters and kana, using Unicode names."""
    mapping = dict(entry.split(":") for entry in BASE_TRANSLITERATIONS.split())
    for letter in map(chr, range(0x80, 0x3100)):
        name = unicodedata.name(letter, "")
        base = unicodedata.normalize("NFD", letter)[0]
        if letter in mapping:
            continue
        if accented := re.fullmatch(r"LATIN SMALL LETTER ([A-Z]) WITH .*", name):
            mapping[letter] = accented[1].lower()
        elif kana := re.fullmatch(
            r"(?:KATAKANA|HIRAGANA) LETTER (SMALL )?([A-Z]+)", name
        ):
            syllable = kana[2].lower()
            if not kana[1]:
                mapping[letter] = HEPBURN.get(syllable, syllable)
            else:
                # The small tsu only lengthens the next consonant.
                mapping[letter] = (
                    "" if syllable == "tu" else _SMALL_KANA_MARKER + syllable
                )
        elif base != letter and base in mapping:
            mapping[letter] = mapping[base]
    # Drop the kana long-vowel mark.
    return {**mapping, "ー": ""}
