"""Replace PII with realistic surrogates using only built-in Spark functions.

1. Detect mentions with regexes and a join against a name table. A name identified by a listed name,
   a title or an introduction phrase is also matched everywhere else in that document, including
   inflected and uppercase forms.
2. Generate a surrogate for each distinct entity in the corpus, seeded by a secret key. Retry if it
   contains the original value, or collides with a real entity or another surrogate. Listed names
   are instead permuted within their script and gender. Distinct entities therefore stay distinct.
3. Replace each mention with its entity's surrogate in the mention's original format, so that all
   mentions of an entity stay consistent.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    first,
    get,
    lead,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    right,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from staffledger.errors import StaffLedgerError
from staffledger.functions.conditions import first_match, is_true
from staffledger.llm.execution import (
    ROW_KEY,
    TEXTS,
    evaluate_once,
    select_keyed_texts,
    materialize,
    materialize_split,
    repartition_small_input,
)
from staffledger.llm.names import (
    NAME_CLASS_COLUMNS,
    inflect_names,
    find_listed_names,
    build_name_forms,
    build_default_names,
)
from staffledger.llm.pii_patterns import (
    ANY_MENTION,
    SECRET_ASSIGNMENT,
    CONTEXT_PATTERNS,
    COUNTRY_CODE,
    PII_PATTERNS,
    build_mention_pattern,
    extract_name_parts,
    extract_titled_given_names,
)
from staffledger.llm.surrogates import (
    canonicalize,
    generate_surrogate,
    format_like_mention,
    derive_seed,
    leaks_original_value,
    fix_check_digits,
)
from staffledger.operators.skew import join_summary, union_all
from staffledger.session import stash_lifetime

_MAX_ATTEMPTS = 40
_ENTITY_KEY = ["kind", "value", "country"]
_REPLACEMENTS_SCHEMA = "array<struct<kind: string, surrogate: string>>"
_GENDERS = ("female", "male")
_CASED_SCRIPTS = ("Latin", "Cyrillic", "Greek", "Armenian")
# Number of characters before a mention to check for a secret assignment.
_CONTEXT_LENGTH = 16


def replace_pii(docs: DataFrame, key: str, names: DataFrame | None = None) -> DataFrame:
    """Replace names, streets, emails, IPs, secrets, and phone, card, account and identity numbers.

    Each output row has ``doc_id``, the new ``text``, ``n_entities`` and ``replacements``, which
    lists each ``kind`` and ``surrogate`` in text order. No surrogate contains its original value,
    and intermediate tables with original values are deleted before this function returns.

    ``names`` is a name table as described in :mod:`staffledger.llm.names`, and defaults to the
    small built-in table. A listed name is replaced by another with the same script, gender and
    grammatical case, using names absent from the corpus while the table has enough of them. The
    gender of an unlisted given name is inferred from its title. Surnames keep their script, vowel
    pattern and suffix; numbers keep their separators and check digit validity. A surrogate exceeds
    its format only if the format has too few distinct values. Results are deterministic for a given
    key, table and corpus; on a collision, the entity that sorts first keeps the surrogate.

    Texts without mentions, including null and empty ones, are returned unchanged, and long texts
    are scanned in full. Ids are only passed through and may be null or duplicated, and duplicate
    rows get identical results. Empty input produces empty output, and other columns are ignored.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    # Literals are visible in query plans, so use a key derived for this purpose only.
    key = hashlib.sha256(f"surrogates {key}".encode()).hexdigest()
    texts = select_keyed_texts(docs)
    with stash_lifetime() as retain:
        names = materialize(
            inflect_names(
                build_default_names(docs.sparkSession) if names is None else names
            )
        )
        forms = materialize(build_name_forms(names))
        # Split off texts without mentions now to avoid a join to recover them later.
        scanned_docs = _split_at_mentions(repartition_small_input(texts), forms)
        pii_docs, clean_docs = materialize_split(
            scanned_docs, col("mentions").isNotNull(), **TEXTS
        )
        mentions = materialize(_resolve_mentions(_classify_mentions(pii_docs), forms))
        surrogates = _assign_surrogates(mentions, names, key)
        rewritten = retain(
            materialize(_replace_mentions(pii_docs, mentions, surrogates))
        )
        unchanged = retain(clean_docs).select("doc_id", "text")
    replacements = coalesce("replacements", array().cast(_REPLACEMENTS_SCHEMA))
    return rewritten.unionByName(unchanged, allowMissingColumns=True).select(
        "doc_id",
        "text",
        size(replacements).cast("long").alias("n_entities"),
        replacements.alias("replacements"),
    )


def _split_at_mentions(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Split each text into its ``mentions`` and the segments ``between`` them.

    Rows without mentions keep ``text`` instead. One column per gender lists the given names whose
    title indicates that gender.
    """
    text = col("text")
    pattern = col("pattern")
    doc_names = col("own_names")
    may_have_mentions = col("listed").isNotNull() | text.rlike(ANY_MENTION)
    names = concat(extract_name_parts(text, col("listed")), coalesce("sure", array()))
    doc_pattern = when(doc_names.isNotNull(), build_mention_pattern(doc_names))
    has_mentions = is_true(size("mentions") > 0)
    mention_columns = {
        "mentions": col("mentions"),
        "between": split(text, pattern),
        **{gender: extract_titled_given_names(text, gender) for gender in _GENDERS},
    }
    return (
        join_summary(texts, materialize(find_listed_names(texts, forms)), ROW_KEY)
        .withColumn("own_names", evaluate_once(when(may_have_mentions, names)))
        .withColumn("pattern", evaluate_once(doc_pattern))
        .withColumn("mentions", evaluate_once(regexp_extract_all(text, pattern, 0)))
        .select(
            *ROW_KEY,
            when(~has_mentions, text).alias("text"),
            *(
                when(has_mentions, column).alias(name)
                for name, column in mention_columns.items()
            ),
        )
    )


def _classify_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its index in the text (``number``) and candidate entity."""
    mention, kind = col("mention"), col("kind")
    left_context = right(col("between")[col("number")], lit(_CONTEXT_LENGTH))

    def build_rules(patterns: dict[str, str]) -> list:
        return [
            (mention.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in patterns.items()
        ]

    is_secret_assignment = left_context.rlike(f"""{SECRET_ASSIGNMENT}["']$""")
    kind_rules = [
        *build_rules(PII_PATTERNS),
        (is_secret_assignment, "secret"),
        *build_rules(CONTEXT_PATTERNS),
    ]
    gender_rules = ((array_contains(gender, mention), gender) for gender in _GENDERS)
    return materialize(
        pii_docs.select("*", posexplode("mentions").alias("number", "mention"))
        .withColumn("kind", evaluate_once(first_match(kind_rules, otherwise="secret")))
        .select(
            *ROW_KEY,
            "number",
            "mention",
            "kind",
            canonicalize(kind, mention).alias("value"),
            when(kind == "phone", regexp_substr(mention, lit(COUNTRY_CODE))).alias(
                "country"
            ),
            first_match(gender_rules).alias("gender"),
        )
    )


def _resolve_mentions(mentions: DataFrame, forms: DataFrame) -> DataFrame:
    """Resolve each mention to an entity using the name table and the rest of the corpus.

    A word that a title identifies as a given name is treated as one throughout the corpus. A phone
    number without a country code inherits the minimum code seen for it elsewhere in the corpus.
    """
    kind, form = col("kind"), col("form")
    mentions = mentions.withColumn(
        "form",
        when(kind == "phone", col("value"))
        .when(kind == "surname", lower("mention"))
        .when(kind == "full_name", substring("value", 2, 2))
        # Never matches, but avoids the skew of all other mentions sharing one join key.
        .otherwise(concat_ws(":", kind, "value")),
    )
    script = first_match(
        (form.rlike(rf"^\p{{Is{name}}}"), name) for name in _CASED_SCRIPTS
    )
    is_name = col("gender").isNotNull()
    inferred_forms = (
        mentions.filter(form.isNotNull() & (is_name | col("country").isNotNull()))
        .groupBy("form")
        .agg(F.min("gender").alias("gender"), F.min("country").alias("country"))
        .withColumns(
            {"kind": when(is_name, "given_name"), "value": form, "script": script}
        )
    )
    lookup = forms.unionByName(
        inferred_forms.join(forms, "form", "left_anti"), allowMissingColumns=True
    )
    lookup = materialize(lookup.select("form", struct(*lookup.columns).alias("known")))
    is_known_name = (kind == "surname") & col("known").isNotNull()
    return join_summary(mentions, lookup, ["form"]).select(
        *ROW_KEY,
        "number",
        "mention",
        *(
            when(is_known_name, col("known")[name]).otherwise(col(name)).alias(name)
            for name in ("kind", "value")
        ),
        coalesce("country", "known.country", lit("")).alias("country"),
        "known.script",
        "known.gender",
        zeroifnull("known.case").alias("case"),
    )


def _assign_surrogates(mentions: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Assign each entity a unique surrogate, with one entry in ``forms`` per grammatical case."""
    entities = materialize(
        mentions.groupBy(_ENTITY_KEY).agg(
            *(F.min(name).alias(name) for name in ("script", "gender"))
        )
    )
    rings = materialize(_build_name_rings(names, entities, key))
    targets = rings.select(*NAME_CLASS_COLUMNS, col("seat").alias("new_seat"), "forms")
    permuted_names = materialize(
        join_summary(
            rings.filter("is_used AND new_seat != seat").drop("forms"),
            targets,
            targets.columns[:-1],
        )
        .withColumn("country", lit(""))
        .select(*_ENTITY_KEY, "forms")
    )
    pending = _with_template_names(
        entities.join(permuted_names, _ENTITY_KEY, "left_anti"), rings, key
    )
    reserved = entities.select("kind", "value").union(
        permuted_names.select("kind", col("forms")[0])
    )
    generated = _generate_unique_surrogates(
        materialize(pending), reserved.toDF("kind", "surrogate"), key
    )
    forms = array("surrogate").alias("forms")
    return union_all(
        [permuted_names, *(df.select(*_ENTITY_KEY, forms) for df in generated)]
    )


def _build_name_rings(names: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Arrange each class of names in a ring ordered by keyed hash, with names in the corpus first.

    Each ring is rotated by its number of used names, so they map to unused names where possible.
    """
    used_names = entities.select("kind", "value", lit(True).alias("is_used"))
    class_window = Window.partitionBy(NAME_CLASS_COLUMNS)
    ordered_window = class_window.orderBy(
        desc("is_used"), derive_seed(key, col("value"))
    )
    shift = least(count("is_used").over(class_window), col("seats") - 1)
    return (
        names.join(used_names, ["kind", "value"], "left")
        .withColumns(
            {
                "seat": row_number().over(ordered_window) - 1,
                "seats": count("*").over(class_window),
            }
        )
        .withColumn("new_seat", (col("seat") + shift) % col("seats"))
    )


def _with_template_names(entities: DataFrame, rings: DataFrame, key: str) -> DataFrame:
    """Add ``model``, a listed given name of the same script and gender, to entities with a gender.

    If that name or the original contains the other, fall back to the next name in the ring.
    """
    value = col("value")
    group_keys = ["script", "gender"]
    given_names = rings.filter(
        (col("kind") == "given_name") & col("gender").isNotNull()
    )
    window = Window.partitionBy(group_keys).orderBy("seat")
    next_name = coalesce(lead(value).over(window), first(value).over(window))
    candidates = given_names.select(
        *group_keys, "seat", array(value, next_name).alias("choices")
    )
    ring_index = pmod(xxhash64(derive_seed(key, value)), col("seats"))
    with_ring_size = join_summary(
        entities, given_names.select(*group_keys, "seats").distinct(), group_keys
    )
    valid_candidates = F.filter(
        "choices", lambda name: ~name.contains(value) & ~value.contains(name)
    )
    with_candidates = join_summary(
        with_ring_size.withColumn("seat", ring_index), candidates, [*group_keys, "seat"]
    )
    return with_candidates.select(*_ENTITY_KEY, get(valid_candidates, 0).alias("model"))


def _generate_unique_surrogates(
    pending: DataFrame, reserved: DataFrame, key: str
) -> list[DataFrame]:
    """Return one DataFrame per attempt, with the entities that received a unique ``surrogate``."""
    kind = col("kind")
    value = col("value")
    surrogate = col("surrogate")
    # Safe to collect: one row per distinct character, bounded by the size of Unicode.
    characters = pending.select(explode(split(value, ""))).distinct()
    alphabet = [character for (character,) in characters.collect()]
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        seed = derive_seed(key, *map(col, _ENTITY_KEY), lit(attempt))
        candidate = generate_surrogate(
            kind, value, col("model"), col("seed"), attempt, alphabet
        )
        accepted = materialize(
            pending.withColumn("seed", evaluate_once(seed))
            .withColumn("draw", evaluate_once(candidate))
            .withColumn(
                "surrogate", evaluate_once(fix_check_digits(kind, value, col("draw")))
            )
            .filter(~leaks_original_value(kind, value, surrogate))
            .join(reserved, reserved.columns, "left_anti")
            .groupBy(reserved.columns)
            .agg(F.min(struct("value", "country")).alias("winner"))
            .select(*reserved.columns, "winner.*")
        )
        assigned.append(accepted)
        reserved = reserved.union(accepted.select(reserved.columns))
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "left_anti"))
    raise StaffLedgerError(
        "some kind of entity has too few values left for distinct surrogates"
    )


def _replace_mentions(
    pii_docs: DataFrame, mentions: DataFrame, surrogates: DataFrame
) -> DataFrame:
    """Return ``doc_id``, the rewritten ``text`` and ``replacements`` for each row with mentions."""
    surrogate = coalesce(get("forms", "case"), col("forms")[0])
    formatted = format_like_mention(*map(col, ("kind", "mention", "value")), surrogate)
    entry = struct("number", "kind", formatted.alias("surrogate"))
    # Duplicate rows produce identical entries, which collect_set deduplicates.
    sorted_entries = transform(
        sort_array(collect_set("entry")), lambda entry: entry.dropFields("number")
    )
    replacements = (
        join_summary(mentions, surrogates, _ENTITY_KEY, "inner")
        .select(*ROW_KEY, entry.alias("entry"))
        .groupBy(ROW_KEY)
        .agg(sorted_entries.alias("replacements"))
    )
    interleaved = zip_with(
        "between",
        "replacements",
        lambda segment, replacement: concat_ws("", segment, replacement["surrogate"]),
    )
    return join_summary(pii_docs, replacements, ROW_KEY, "inner").select(
        "doc_id", concat_ws("", interleaved).alias("text"), "replacements"
    )
