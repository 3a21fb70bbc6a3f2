"""PII detection patterns in Java regex syntax.

The name table is not embedded in any pattern. Patterns that depend on it are built per document,
from the names found by a join or an earlier pattern.
"""

from __future__ import annotations

from itertools import chain
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    concat_ws,
    flatten,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    upper,
    when,
)

# The most common Chinese and Korean surnames. Each is one character, directly before the given name.
CHINESE_SURNAMES = "王李张刘陈杨黄赵吴周徐孙朱胡郭何林罗郑梁"
KOREAN_SURNAMES = "김이박최정강조윤장임한오서신권황안송류홍"

# Titles, keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Signora Г-жа السيدة श्रीमती".split(),
    "male": "Mr Sir Herr Monsieur Señor Signor Г-н السيد श्री".split(),
    None: "Dr Prof".split(),
}
ALL_TITLES = list(chain.from_iterable(TITLES.values()))
# Self-introduction phrases, surname particles and street suffixes.
_INTRODUCTION_PHRASES = (
    "my name is|mein name ist|ich heiße|je m'appelle|me llamo|меня зовут"
)
_SURNAME_PARTICLES = "van|von|de|del|della|der|den|da|di|dos|la|bin"
_STREET_SUFFIXES = "Street|Road|Avenue|Lane|Drive|Boulevard|Square|St|Rd|Ave|Blvd"
# Case and gender suffixes of Russian and Greek surnames and patronymics.
SURNAME_INFLECTION = (
    "(?iu:(?<=.[оеё]в|..ин)(?:ыми|ым|ых|ой|а|у|е|ы)"
    "|(?<=.[сц]к)(?:ого|ому|ими|ий|ая|ой|ую|им|ом|ие|их)"
    "|(?<=[ое]вич)(?:ем|а|у|е)|(?<=[ое]вн)(?:ой|а|у|е|ы)"
    r"|(?<=\p{IsGreek}{3})(?:ος|ου|ης|ας|ο|η|α))"
)

# Thai and CJK characters may be adjacent to an entity, as these scripts need no space after a word.
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_&&[^\x{0E00}-\x{0E7F}\x{3040}-\x{D7FF}]]"
_START = f"(?<!{_WORD_CHARACTER})"
_END = f"(?!{_WORD_CHARACTER})"
# No entity starts at or within a plain lowercase word. Checked first to reject most positions early.
_NOT_PLAIN_WORD = f"(?<![{ascii_lowercase}])(?![{ascii_lowercase}]{{0,31}}+[,.]? )"
_DOMAIN = r"(?:[\p{L}\p{M}\d-]{1,63}\.){1,8}(?:[A-Za-z]{2,24}|[\p{L}\p{M}]{2,24})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HEXTETS = f"{_HEXTET}(?::{_HEXTET}){{0,5}}"

_CAPITALISED = r"\p{Lu}[\p{Ll}\p{M}]{1,30}"
_UPPERCASE_WORD = r"\p{Lu}[\p{Lu}'’-]*\p{Lu}"
_SURNAME = rf"(?:\p{{Lu}}['’])?{_CAPITALISED}(?:-?{_CAPITALISED})?"
# A word in the Unicode blocks from Hebrew to Sinhala, whose scripts use spaces but have no case.
_CASELESS_WORD = r"[\x{0590}-\x{0DFF}&&[\p{L}\p{M}]]{2,30}+"
_NAME_PART = f"{_SURNAME}|{_UPPERCASE_WORD}|{_CASELESS_WORD}"
_CHINESE_SURNAME = f"[{CHINESE_SURNAMES}]"
_KOREAN_SURNAME = rf"(?<!\p{{L}})[{KOREAN_SURNAMES}]"
_SINGLE_CHAR_SURNAME = f"(?:{_CHINESE_SURNAME}|{_KOREAN_SURNAME})"
_NAME_BEFORE_HONORIFIC = (
    rf"{_CHINESE_SURNAME}\p{{IsHan}}{{0,2}}?(?=先生|女士|小姐)"
    rf"|{_KOREAN_SURNAME}\p{{IsHangul}}{{2}}(?= ?씨)"
)
_CJK_LOOKAHEAD = r"(?=[\x{3400}-\x{D7FF}])"

# Candidate tokens to look up in the name table.
NAME_CANDIDATE = (
    rf"(?![ {ascii_lowercase}])(?:\p{{Lu}}[\p{{L}}\p{{M}}]{{1,30}}+|{_CASELESS_WORD}"
    rf"|{_CJK_LOOKAHEAD}(?<={_SINGLE_CHAR_SURNAME})\p{{Lo}}{{2}})"
)

SECRET_PREFIX = "(?:AKIA|gh[opsu]_|[sp]k[-_](?:live_|test_|proj[-_])?|xox[abp]-)"
COUNTRY_CODE = r"\+(?:[17]|\d\d)"
# A country code or the domestic trunk prefix 0, which North American numbers do not use.
DIALLING_PREFIX = rf"(?:{COUNTRY_CODE}|0(?!\d\d[ .-]\d{{3}}[ .-]\d{{4}}$))"

# Patterns for entities identifiable by format alone, in order of precedence.
PII_PATTERNS = {
    "email": rf"{_WORD_CHARACTER}[{_WORD_CHARACTER}.%+-]{{0,63}}+@{_DOMAIN}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}|(?=[0-9A-Fa-f]{{0,3}}\d){_HEXTETS}::{_HEXTETS}",
    # Every group except the bank code must contain a digit, to avoid matching a following word.
    "iban": (
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}"
        r"(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?"
    ),
    "card": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|(?<!\d\.)\d{14,19}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
        r"|0[1-9](?:\d{0,3}[ -]\d{3,4}[ -]\d{4}|(?:[ .]\d\d){4})"
    ),
    "secret": (
        rf"[0-9A-Fa-f]{{32,}}+|{SECRET_PREFIX}(?=[\w-]{{0,63}}\d|[A-Za-z-]{{16}})[\w-]{{16,}}+"
    ),
}
# Patterns for entities that are detected from their context.
CONTEXT_PATTERNS = {
    "surname": _NAME_PART,
    "full_name": rf"{_SINGLE_CHAR_SURNAME}\p{{Lo}}{{0,2}}",
    "street": r"[1-9]\d{0,4}(?: \p{Lu}\p{Ll}{1,30}){1,3}",
}

SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|key)["']? ?[=:] ?"""
_QUOTED_SECRET = rf"""(?<=["'])(?<={SECRET_ASSIGNMENT}["'])[^\s"']{{8,}}+(?=["'])"""
# An unquoted secret must contain a digit to distinguish it from a variable name.
_BARE_SECRET = (
    rf"(?=[A-Za-z_+/-]{{0,63}}+\d)(?<={SECRET_ASSIGNMENT})[\w+/-]{{8,}}+(?![(\[]|\.\w)"
)
_STREET = f"{CONTEXT_PATTERNS['street']}(?= (?:{_STREET_SUFFIXES}){_END})"
_NON_NAME_PII = "|".join(
    [_QUOTED_SECRET, *PII_PATTERNS.values(), _BARE_SECRET, _STREET]
)

# Pattern placeholders that are replaced with the names found in each document.
_LISTED, _OWN = "<listed>", "<own>"
_NEVER_MATCH = "(?!)"
_TITLE = rf"(?:{'|'.join(ALL_TITLES)})\.? "
_NAME_PREFIX = rf"(?:(?:{_TITLE}){{1,3}}+|(?=\p{{Lu}})(?<=\p{{L}} )(?<=(?iu:{_INTRODUCTION_PHRASES}) ))"
_SUBSEQUENT_NAME = (
    rf"(?:\p{{Lu}}\. ){{0,2}}(?:(?:{_SURNAME_PARTICLES}) |[ae]l-){{0,2}}"
    f"(?!{_TITLE}|(?:{_STREET_SUFFIXES}){_END}){_SURNAME}"
)
_FULL_NAME = (
    # One or two names following listed names, a title or an introduction phrase.
    f"(?:{_NAME_PREFIX}(?:{_LISTED}[ -]){{0,4}}|(?:{_CAPITALISED}-)?(?:{_LISTED}[ -]){{1,4}})"
    f"{_SUBSEQUENT_NAME}(?: {_SUBSEQUENT_NAME})?"
    rf"|{_LISTED}(?<=\p{{Lu}}) {_UPPERCASE_WORD}"
    # Caseless scripts: the word after a title, or an Arabic name of origin (nisba) after a listed name.
    rf"|{_TITLE}{_CASELESS_WORD}|{_LISTED} ال\p{{Lo}}{{2,20}}ي"
)


def _build_boundary_pattern(word_pattern: str, cjk_pattern: str) -> str:
    """Build a regex matching ``word_pattern`` as whole words or ``cjk_pattern`` within CJK text."""
    return f"{_NOT_PLAIN_WORD}(?:{_START}(?:{word_pattern}){_END}|{_CJK_LOOKAHEAD}(?:{cjk_pattern}))"


# Matches if and only if the text contains a mention detectable without the name table.
ANY_MENTION = _build_boundary_pattern(
    f"{_NON_NAME_PII}|{_FULL_NAME}".replace(_LISTED, _NEVER_MATCH),
    _NAME_BEFORE_HONORIFIC,
)


def extract_name_parts(text: Column, listed_names: Column) -> Column:
    """Extract the parts of names identified by a title, an introduction or ``listed_names``."""
    pattern = _build_boundary_pattern(
        _FULL_NAME, f"{_NAME_BEFORE_HONORIFIC}|{_SINGLE_CHAR_SURNAME}{_LISTED}"
    )
    full_names = regexp_extract_all(
        text, _substitute_names(pattern, _LISTED, listed_names), 0
    )
    part_pattern = lit(rf"{_NAME_PART}|{_CJK_LOOKAHEAD}\p{{Lo}}{{2,}}")
    parts = regexp_extract_all(concat_ws(" ", full_names), part_pattern, 0)
    return array_except(parts, split(lit(" ".join(ALL_TITLES)), " "))


def extract_titled_given_names(text: Column, gender: str) -> Column:
    """Extract given names that appear between a title for ``gender`` and another name."""
    title = (
        rf"{_NOT_PLAIN_WORD}{_START}(?:{'|'.join(TITLES[gender])})\.? (?:{_TITLE})?+"
    )
    return regexp_extract_all(
        text, lit(f"{title}({_CAPITALISED}) {_SUBSEQUENT_NAME}"), 1
    )


def build_mention_pattern(doc_names: Column) -> Column:
    """Build a regex for all PII in a document, including inflected and uppercase ``doc_names``."""
    suffix_pattern = f"{SURNAME_INFLECTION}$"
    stems = transform(doc_names, lambda name: regexp_replace(name, suffix_pattern, ""))
    variants = flatten(transform(stems, lambda stem: array(stem, upper(stem))))
    pattern = _build_boundary_pattern(
        f"{_NON_NAME_PII}|{_OWN}{SURNAME_INFLECTION}?",
        f"{_NAME_BEFORE_HONORIFIC}|{_OWN}",
    )
    return _substitute_names(pattern, _OWN, variants)


def _substitute_names(pattern: str, placeholder: str, names: Column) -> Column:
    """Replace ``placeholder`` in ``pattern`` with an alternation of the quoted ``names``.

    Names are sorted in descending order so that a hyphenated name is tried before its prefix.
    """
    quoted = concat_ws(r"\E|\Q", sort_array(array_distinct(names), asc=False))
    alternation = when(quoted == "", _NEVER_MATCH).otherwise(
        format_string(r"(?:\Q%s\E)", quoted)
    )
    return replace(lit(pattern), lit(placeholder), alternation)
