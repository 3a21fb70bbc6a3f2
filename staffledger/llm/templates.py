"""Tokenize text into a *template*: lower-cased words with typed placeholders for variable parts.

Each number, name, unit and gendered pronoun becomes one typed token, even if it spans several
words. For example, "Ann ran 5 km" and "Bo Li ran twenty-one miles" have the same template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from staffledger.llm.execution import evaluate_once
from staffledger.llm.line_fingerprints import normalised, add_words

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

_SMALL_NUMBERS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen
""".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_SCALES = "hundred thousand million billion dozen".split()
_NUMBER_WORDS = [*_SMALL_NUMBERS, *_TENS, *_SCALES]
_UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg lb lbs oz ml l ms sec min h hr mph kph usd eur".split()
)
_UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram
    gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule newton acre
    hectare
""".split()
_UNITS = [
    *_UNIT_SYMBOLS,
    *(noun + ending for noun in _UNIT_NOUNS for ending in ("", "s")),
    *"inch inches foot feet percent yen".split(),
]
_GENDERED_PRONOUNS = "he him his himself she her hers herself".split()
# Common sentence-initial words, which must not be mistaken for names when capitalised.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given how if in is it its let no not of on or since so solve suppose that the their then
    there these they this to was we were what when where which while who why will with you
""".split()
# German capitalises every noun, so a capitalised word after one of these is not treated as a name.
_GERMAN_ARTICLES = """
    der die das den dem des ein eine einen einem einer eines im ins zum zur vom beim
""".split()

_NAME_STOPWORDS = "|".join(
    [
        *_SENTENCE_STARTERS,
        *_GERMAN_ARTICLES,
        *_NUMBER_WORDS,
        *_UNITS,
        *_GENDERED_PRONOUNS,
    ]
)
_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_NAME_PART = rf"(?={_CAPITALISED})(?!(?i:{_NAME_STOPWORDS})\b){_CAPITALISED}"
_FULL_NAME = rf"(?={_CAPITALISED}[ -]\p{{Lu}}){_NAME_PART}(?:[ -]{_NAME_PART}){{1,30}}"
# A number continues after a tens or scale word, or when a scale word follows it.
# Each branch starts with a cheap lookaround to fail fast.
_NUMBER_CONTINUATION = (
    rf"(?<=[ydn])(?<={'|'.join(_TENS + _SCALES)})[ -](?:{'|'.join(_NUMBER_WORDS)})\b"
    rf"|(?= (?:{'|'.join(_SCALES)})\b)(?<=[0-9]|\b(?:{'|'.join(_NUMBER_WORDS)})) [a-z]+"
)
# A noun after an article and an optional adjective. The leading space is kept to mark it as a noun.
_GERMAN_NOUN = (
    rf" (?=\p{{Lu}})(?<=[emnrs] )"
    rf"(?<=\b(?i:{'|'.join(_GERMAN_ARTICLES)}) (?:\p{{Ll}}{{2,16}}e[mnrs]? )?){_CAPITALISED}"
)
# Matches a Chinese or kana character, a German noun, a multi-word name, a word or a full number.
_TOKEN = (
    rf"[\x{{3040}}-\x{{9FFF}}]|{_GERMAN_NOUN}|{_FULL_NAME}"
    rf"|(?:[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,:/][0-9]++){{0,8}})(?i:{_NUMBER_CONTINUATION}){{0,8}}"
)


def tokenize_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased tokens (``words``) and their types (``kinds``)."""
    tokens = regexp_extract_all(replace("text", lit("\n"), lit(" ")), lit(_TOKEN), 0)
    return (
        texts.withColumn("tokens", evaluate_once(tokens))
        .withColumn(
            "words", evaluate_once(transform("tokens", lambda token: lower(token)))
        )
        .withColumn(
            "kinds", evaluate_once(zip_with("tokens", "words", _classify_token))
        )
        .drop("text", "tokens")
    )


def tokenize_words(texts: DataFrame) -> DataFrame:
    """Like :func:`tokenize_templates`, but with one token per word and no placeholders."""
    words_df = add_words(texts, "words", normalised(col("text"))).drop("text")
    return words_df.withColumn(
        "kinds", evaluate_once(array_repeat(lit(WORD), size("words")))
    )


def _classify_token(token: Column, word: Column) -> Column:
    """Return the token's placeholder type, or ``WORD`` if none. ``word`` is its lower-case form."""
    is_capitalised = (token != word) & (token != upper(token))
    first_word = substring_index(substring_index(word, " ", 1), "-", 1)
    lexicon_kind = (
        when(word.isin(_UNITS), UNIT)
        .when(word.isin(_GENDERED_PRONOUNS), PRONOUN)
        .otherwise(NUMBER)
    )
    return (
        when(token < "A", when(token.startswith(" "), WORD).otherwise(NUMBER))
        .when(
            first_word.isin([*_NUMBER_WORDS, *_UNITS, *_GENDERED_PRONOUNS]),
            lexicon_kind,
        )
        .when(is_capitalised & ~word.isin(_SENTENCE_STARTERS + _GERMAN_ARTICLES), NAME)
        .otherwise(WORD)
    )
