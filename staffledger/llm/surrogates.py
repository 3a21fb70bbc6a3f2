"""Column expressions that generate keyed PII surrogates and format them to match each mention.

An entity is identified by its ``kind`` and a canonical ``value`` shared by all of its mentions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    equal_null,
    from_json,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from staffledger.llm.alphabets import group_by_replacement_pool
from staffledger.llm.execution import bind_value
from staffledger.llm.pii_patterns import (
    DIALLING_PREFIX,
    SECRET_PREFIX,
    SURNAME_INFLECTION,
)

# From this attempt on, assume the format's value space is exhausted and generate wider surrogates.
WIDEN_FROM_ATTEMPT = 6

_DIGIT_KINDS = ("phone", "card", "ssn")
_NAME_KINDS = ("given_name", "surname", "full_name")
_HEX_LETTERS = "abcdef"
_HEXADECIMAL = "^(?:[0-9a-f:]+|[0-9A-F:]+)$"
_LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"
# Secrets matching this pattern keep their "-" and "_" separators. In others, symbols are randomized.
_GROUPED = f"^{_LETTER_OR_DIGIT}++(?:[-_]{_LETTER_OR_DIGIT}++)*+$"
# These prefixes and suffixes are preserved because they identify the type of value, not its owner.
_PRESERVED_PREFIXES = {
    "card": r"^\d",
    "iban": "^..",
    "secret": f"^{SECRET_PREFIX}(?=.{{16}})",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "surname": "(?<=..)(?:ov|ova|ová|ski|ska|son|dóttir|[оеё]в(?:ич|н)?|ин|[сц]к|յան)$",
}
# Pool IDs are code points starting here, so one ``translate`` maps every character to its pool.
_FIRST_POOL = 0x100


def canonicalize(kind: Column, mention: Column) -> Column:
    """Normalize a mention to its entity's canonical value.

    Strips separators and dialling prefixes from numbers, and inflections from surnames. All values
    are lowercased except non-hexadecimal secrets, which are case-sensitive.
    """
    return (
        when(kind == "phone", regexp_replace(mention, rf"^{DIALLING_PREFIX}|\D", ""))
        .when(kind.isin(*_DIGIT_KINDS, "iban"), lower(translate(mention, " -", "")))
        .when(
            kind == "surname",
            lower(regexp_replace(mention, f"{SURNAME_INFLECTION}$", "")),
        )
        .when(_is_case_sensitive(kind, mention), mention)
        .otherwise(lower(mention))
    )


def derive_seed(key: str, *parts: Column) -> Column:
    """Return a keyed hash of ``parts`` that cannot be reproduced without ``key``."""
    inner_hash = sha2(concat_ws("\0", lit(key), *parts), 256)
    return sha2(concat(lit(key), inner_hash), 256)


def generate_surrogate(
    kind: Column,
    value: Column,
    model: Column,
    seed: Column,
    attempt: int,
    alphabet: Iterable[str],
) -> Column:
    """Generate a canonical surrogate from ``seed`` with the kind, script and format of ``value``.

    ``alphabet`` must contain every character in the values. For names that should convey gender,
    ``model`` is a template from the name list. A given name uses it unchanged on the first attempt
    and appends a random hyphenated part on retries; other kinds prepend random characters to it.
    """
    prefix = _extract_preserved_affix(kind, value, _PRESERVED_PREFIXES)
    suffix = _extract_preserved_affix(kind, value, _PRESERVED_SUFFIXES)
    pad_length = max(attempt - WIDEN_FROM_ATTEMPT + 1, 0)

    def left_pad(text: Column) -> Column:
        padding = when(kind.isin(*_NAME_KINDS), text).otherwise("0")
        return concat(left(repeat(padding, pad_length), lit(pad_length)), text)

    def finalize_surrogate(candidate: Column) -> Column:
        retry_suffix = when(lit(attempt > 0), candidate)
        return (
            when(kind == "street", regexp_replace(candidate, "^0", "1"))
            .when(model.isNull(), candidate)
            .when(kind == "given_name", concat_ws("-", model, retry_suffix))
            .otherwise(concat(left(candidate, lit(1 + pad_length)), model))
        )

    is_hex = kind.isin("secret", "ipv6") & value.rlike(_HEXADECIMAL)
    body = _strip_preserved_affixes(kind, value)
    pools = group_by_replacement_pool({"0", *alphabet})
    is_grouped_secret = when(kind == "secret", value.rlike(_GROUPED))
    preserve_symbols = is_grouped_secret.otherwise(body.rlike(_LETTER_OR_DIGIT))
    randomized = _randomize_characters(
        bind_value(body, left_pad), seed, pools, is_hex, preserve_symbols
    )
    return when(
        kind == "ipv4", _generate_ipv4(value, seed, any_width=pad_length > 0)
    ).otherwise(bind_value(concat(prefix, randomized, suffix), finalize_surrogate))


def leaks_original_value(kind: Column, value: Column, surrogate: Column) -> Column:
    """Check if a surrogate contains the original value or reuses its email local part, ignoring case."""
    local_parts = (substring_index(address, "@", 1) for address in (value, surrogate))
    contains_original = contains(
        *(
            lower(_strip_preserved_affixes(kind, column))
            for column in (surrogate, value)
        )
    )
    return contains_original | ((kind == "email") & equal_null(*local_parts))


def fix_check_digits(kind: Column, value: Column, surrogate: Column) -> Column:
    """Recompute card or IBAN check digits so the surrogate is valid exactly when the original is."""
    body = left(surrogate, length(surrogate) - 1)
    luhn_check_digit = pmod(
        _luhn_sum(value) - _luhn_sum(concat(body, lit("0"))), lit(10)
    )
    country = left(surrogate, lit(2))
    account = substr(surrogate, lit(5))
    remainder_diff = _iban_remainder(value) - _iban_remainder(
        concat(country, lit("00"), account)
    )
    iban_check_digits = lpad(
        (pmod(remainder_diff - 2, lit(97)) + 2).cast("string"), 2, "0"
    )
    return (
        when(kind == "card", concat(body, luhn_check_digit.cast("string")))
        .when(kind == "iban", concat(country, iban_check_digits, account))
        .otherwise(surrogate)
    )


def format_like_mention(
    kind: Column, mention: Column, value: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match the separators, prefix, inflection and case of a mention."""

    def substitute_char(char: Column, index: Column) -> Column:
        position_from_end = regexp_count(substr(mention, index + 1), lit("[0-9A-Z]"))
        is_replaceable = char.rlike("[0-9A-Z]") & (position_from_end <= length(value))
        # Any extra characters in a widened surrogate go in the first replaceable position.
        extra_length = when(
            position_from_end == length(value), length(surrogate) - position_from_end
        ).otherwise(0)
        replacement = upper(
            surrogate.substr(-position_from_end - extra_length, extra_length + 1)
        )
        return when(is_replaceable, replacement).otherwise(char)

    def match_case(surrogate_char: Column, mention_char: Column) -> Column:
        reference_char = coalesce(mention_char, right(mention, lit(1)))
        return when(
            reference_char != lower(reference_char), upper(surrogate_char)
        ).otherwise(surrogate_char)

    inflection = when(
        kind == "surname", regexp_extract(mention, f"{SURNAME_INFLECTION}$", 0)
    )
    inflected = concat_ws("", surrogate, inflection)
    formatted_chars = transform(_split_characters(mention), substitute_char)
    case_matched_chars = zip_with(
        _split_characters(inflected), _split_characters(mention), match_case
    )
    capitalised = replace(initcap(translate(surrogate, "-", " ")), lit(" "), lit("-"))
    return (
        when(kind.isin(*_DIGIT_KINDS, "iban"), concat_ws("", formatted_chars))
        .when(_is_case_sensitive(kind, mention), surrogate)
        .when((kind == "given_name") & (mention != upper(mention)), capitalised)
        .otherwise(concat_ws("", case_matched_chars))
    )


def _is_case_sensitive(kind: Column, mention: Column) -> Column:
    return (kind == "secret") & ~mention.rlike(_HEXADECIMAL)


def _split_characters(text: Column) -> Column:
    return split(text, "")


def _extract_preserved_affix(
    kind: Column, value: Column, patterns: dict[str, str]
) -> Column:
    affixes = (
        when(kind == kind_name, regexp_extract(value, pattern, 0))
        for kind_name, pattern in patterns.items()
    )
    return coalesce(*affixes, lit(""))


def _strip_preserved_affixes(kind: Column, value: Column) -> Column:
    prefix_length, suffix_length = (
        length(_extract_preserved_affix(kind, value, patterns))
        for patterns in (_PRESERVED_PREFIXES, _PRESERVED_SUFFIXES)
    )
    return value.substr(
        prefix_length + 1, length(value) - prefix_length - suffix_length
    )


def _randomize_characters(
    text: Column,
    seed: Column,
    pools: dict[str, str],
    is_hex: Column,
    preserve_symbols: Column,
) -> Column:
    """Replace each character with a random character from its replacement pool."""
    pool_ids = {pool: chr(_FIRST_POOL + index) for index, pool in enumerate(pools)}
    pools_json = json.dumps({pool_id: pool for pool, pool_id in pool_ids.items()})
    pools_by_id = from_json(lit(pools_json), "map<string, string>")
    member_pool_ids = "".join(
        pool_ids[pool] * len(members) for pool, members in pools.items()
    )

    def randomize_text(inputs: Column) -> Column:
        def randomize_char(pair: Column, index: Column) -> Column:
            char = pair["0"]
            pool = (
                when(inputs["keeps_symbols"] & ~char.rlike(_LETTER_OR_DIGIT), char)
                .when(inputs["is_hex"] & char.between("a", "f"), _HEX_LETTERS)
                .otherwise(pools_by_id[pair["1"]])
            )
            return bind_value(
                pool,
                lambda choices: choices.substr(
                    _random_int_below(length(choices), seed, index) + 1, lit(1)
                ),
            )

        text_pool_ids = translate(
            inputs["text"], "".join(pools.values()), member_pool_ids
        )
        pairs = arrays_zip(
            _split_characters(inputs["text"]), _split_characters(text_pool_ids)
        )
        return concat_ws("", transform(pairs, randomize_char))

    flags = is_hex.alias("is_hex"), preserve_symbols.alias("keeps_symbols")
    return bind_value(struct(text.alias("text"), *flags), randomize_text)


def _generate_ipv4(address: Column, seed: Column, any_width: bool) -> Column:
    """Randomize an IPv4 address, preserving each octet's digit count unless ``any_width`` is set."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        if any_width:
            return _random_int_below(256, seed, index)
        return (
            when(length(octet) == 1, _random_int_below(10, seed, index))
            .when(length(octet) == 2, 10 + _random_int_below(90, seed, index))
            .otherwise(100 + _random_int_below(156, seed, index))
        )

    return concat_ws(
        ".", transform(split(address, r"\."), randomize_octet).cast("array<string>")
    )


def _random_int_below(upper_bound: Column | int, seed: Column, index: Column) -> Column:
    return pmod(xxhash64(seed, index), lit(upper_bound)).cast("int")


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(_split_characters(reverse(digits)), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(_split_characters(rotated), lit(0), update_remainder)
