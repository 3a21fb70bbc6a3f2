"""Replacement character pools for any Unicode script."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from string import digits

from staffledger.llm.pii_patterns import CHINESE_SURNAMES, KOREAN_SURNAMES

# Excludes quotes and escape characters, so replacements are safe inside quoted strings.
SYMBOLS = "!#$%&()*+,-./:;<=>?@[]^_{|}~"

# Per script: all vowels, then the basic vowels and consonants used to build pronounceable words.
_LETTER_CLASSES = {
    "LATIN": ("aeiouæøœı", "aeiou", "bcdfghklmnprstvz"),
    "CYRILLIC": ("аеиоуыэюяіє", "аеиоу", "бвгдзклмнпрст"),
    "GREEK": ("αεηιουω", "αεηιο", "βγδκλμνπρτ"),
    "ARMENIAN": ("աեէըիոօ", "աեիո", "բգդզլկմնպսվտր"),
}
# These scripts have thousands of mostly rare characters, so use a common subset.
_COMMON_CHARACTERS = {"CJK": CHINESE_SURNAMES, "HANGUL": KOREAN_SURNAMES}
# Unicode allocates each script contiguously, with basic letters before rare ones.
_UNICODE_PAGE_SIZE = 256
_MAX_POOL_SIZE = 32


def group_by_replacement_pool(characters: Iterable[str]) -> dict[str, str]:
    """Map each replacement pool to the ``characters`` that use it."""
    chars_by_pool = defaultdict(str)
    for character in sorted(characters):
        chars_by_pool[get_replacement_pool(character)] += character
    return dict(chars_by_pool)


def get_replacement_pool(character: str) -> str:
    """Return two or more characters of the same script, case and class (e.g. vowel, digit, mark).

    Falls back to ASCII symbols if there is no such pool.
    """
    script, category = char_class = _classify_character(character)
    if script in _LETTER_CLASSES and category in ("Ll", "Lu"):
        all_vowels, vowels, consonants = _LETTER_CLASSES[script]
        is_vowel = unicodedata.normalize("NFD", character.lower())[0] in all_vowels
        pool = vowels if is_vowel else consonants
        return pool.upper() if category == "Lu" else pool
    if character.isascii():
        return digits if character.isdigit() else SYMBOLS
    if script in _COMMON_CHARACTERS and category == "Lo":
        return _COMMON_CHARACTERS[script]
    candidates = _group_page_by_class(ord(character) // _UNICODE_PAGE_SIZE).get(
        char_class, ""
    )
    return candidates[:_MAX_POOL_SIZE] if len(candidates) > 1 else SYMBOLS


def _classify_character(character: str) -> tuple[str, str]:
    """Return the script (empty unless a letter, mark or number) and Unicode general category."""
    category = unicodedata.category(character)
    script = unicodedata.name(character, "").partition(" ")[0]
    return script if category[0] in "LMN" else "", category


@cache
def _group_page_by_class(page: int) -> dict[tuple[str, str], str]:
    """Group a Unicode page's printable characters by script and category.

    Skips characters that change under NFKD normalisation or a case round trip.
    """
    chars_by_class = defaultdict(str)
    for character in map(
        chr, range(page * _UNICODE_PAGE_SIZE, (page + 1) * _UNICODE_PAGE_SIZE)
    ):
        is_stable = character == character.swapcase().swapcase()
        if (
            character.isprintable()
            and is_stable
            and unicodedata.is_normalized("NFKD", character)
        ):
            chars_by_class[_classify_character(character)] += character
    return dict(chars_by_class)
