"""Detect verbatim or re-parameterised benchmark questions in a corpus using only Spark built-ins.

1. Tokenize each text twice: as a template, with placeholders for numbers, names and units, and as
   literal words. The literal variant finds copies even when casing changes which names are detected.
2. Hash-join the documents' token windows (n-grams) with the benchmark's. Short items use narrower
   windows, so document windows are generated for every width in use.
3. Treat each match as a seed, or candidate location, and compare the two sides token by token there.
4. Merge runs of matching tokens into an alignment, allowing for insertions and deletions. It is a
   leak if it is long enough and its slots are consistent, meaning it could be produced by
   substituting other values into the item's template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    lag,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from staffledger.functions.conditions import is_true
from staffledger.llm.execution import (
    ROW_KEY,
    filter_by_row_key,
    evaluate_once,
    select_keyed_texts,
    materialize,
    repartition_small_input,
)
from staffledger.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    tokenize_templates,
    tokenize_words,
)
from staffledger.operators.skew import join_summary, union_all
from staffledger.session import stash_lifetime

WINDOW_TOKENS = 6
LEAK_TOKENS = 13
MAX_BROADCAST_WINDOWS = 2_000_000

# Items below these minimums match by chance unless case and punctuation must also match.
_TELLING_WORDS, _TELLING_LETTERS = 3, 10
_ITEM_COLUMNS = [*ROW_KEY, "item_id", "item_key"]
_VARIANT_COLUMNS = [
    "item_id",
    "item_key",
    "reading",
    "is_literal",
    "item_tokens",
    "width",
]
_PAIR_COLUMNS = [*ROW_KEY, *_VARIANT_COLUMNS]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    leak_tokens: int = LEAK_TOKENS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in a document.

    The columns are the document's row key, ``item_id``, ``first_token`` (zero-based),
    ``matched_tokens`` and ``reparameterised``. Full runs of matching tokens must cover
    ``leak_tokens`` of the item, or all of a shorter item. A run is full if its length reaches
    ``window`` or half the item's word count. Runs are merged if their offsets from the item differ
    by less than that length. A shorter run counts if a single inserted or deleted token separates
    it from a full run.

    Repeated numbers, names and units must be substituted consistently, and distinct names must stay
    distinct. A multi-word name or number is one token, and a full name may recur as its first word.
    Runs at one offset that qualify as a leak on their own still qualify after merging. Alignments
    with less than half a window of plain words would match any numeric table, so only their
    unchanged tokens count.

    Verbatim copies are detected at any length. An item shorter than ``window`` must appear unchanged
    and contiguous, since other values make it a different question. With fewer than three words or
    ten letters, its case and punctuation must also match. An item with no words matches nothing.

    The benchmark's window hashes are broadcast if there are at most ``max_broadcast_windows``, so
    only matches are shuffled. Larger benchmarks use a shuffle join, with identical results.
    """
    if not 1 <= window <= leak_tokens:
        raise ValueError("a window must have from 1 to leak_tokens tokens")
    texts = select_keyed_texts(docs)
    with stash_lifetime() as retain:
        items = materialize(_build_item_variants(benchmark, window))
        seeds = materialize(_find_seed_matches(texts, items, max_broadcast_windows))
        alignments = _build_alignments(_find_matching_runs(texts, items, seeds))
        return retain(materialize(_select_leaks(alignments, window, leak_tokens)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_leaks`` and the longest leak for each input row.

    The longest leak is reported as ``item_id``, ``matched_tokens`` and ``reparameterised``, which
    are null, 0 and false for a clean document. Ties go to the smallest ``item_id``. ``options`` are
    passed to :func:`find_leaks`.

    Null and empty texts in either table match nothing, and long texts are not truncated. Ids only
    label the result and may be null or duplicated. Duplicate documents get the same result, and
    duplicate items count once. Empty input returns no rows, an empty benchmark marks every document
    clean, and extra columns are ignored.
    """
    sort_key = struct(
        (-col("matched_tokens")).alias("shortfall"), "item_id", "reparameterised"
    )
    summary = (
        find_leaks(docs, benchmark, **options)
        .groupBy(ROW_KEY)
        .agg(count("*").alias("n_leaks"), F.min(sort_key).alias("longest"))
    )
    return join_summary(select_keyed_texts(docs).drop("text"), summary, ROW_KEY).select(
        "doc_id",
        col("n_leaks").isNotNull().alias("contaminated"),
        zeroifnull("n_leaks").alias("n_leaks"),
        col("longest.item_id").alias("item_id"),
        zeroifnull(-col("longest.shortfall")).alias("matched_tokens"),
        coalesce("longest.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`flag_contamination` marks as clean."""
    return filter_by_row_key(docs, find_leaks(docs, benchmark, **options), "left_anti")


def _build_item_variants(benchmark: DataFrame, window: int) -> DataFrame:
    """Build each item's literal variant and distinct templates in original, lower and title case.

    ``width`` is the variant's window size. ``quote``, if set, must appear verbatim in a document.
    """
    text = col("text").cast("string")
    size = F.size("words")
    items = benchmark.select("item_id", xxhash64(text).alias("item_key"), text)
    literal = tokenize_words(
        items.withColumn("quote", trim(_collapse_whitespace(text)))
    ).filter(size > 0)
    literal = literal.withColumn("half", shiftright(size + 1, 1))
    case_variants = explode(array("quote", lower("quote"), initcap("quote"))).alias(
        "text"
    )
    templates = tokenize_templates(
        literal.select("item_id", "item_key", "half", case_variants)
    )
    is_literal = col("quote").isNotNull()
    n_letters = regexp_count("quote", lit(r"\p{L}"))
    needs_exact_match = (size < _TELLING_WORDS) | (
        (size < window) & (n_letters < _TELLING_LETTERS)
    )
    return (
        literal.unionByName(templates.filter(size >= window), allowMissingColumns=True)
        .distinct()
        .select(
            "item_id",
            "item_key",
            xxhash64("words", "kinds", is_literal).alias("reading"),
            is_literal.alias("is_literal"),
            size.alias("item_tokens"),
            when(size < window, size)
            .otherwise(least("half", lit(window)))
            .alias("width"),
            when(needs_exact_match, col("quote")).alias("quote"),
            "words",
            "kinds",
        )
    )


def _collapse_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"\s+", " ")


def _tokenize(texts: DataFrame, is_literal: bool) -> DataFrame:
    return tokenize_words(texts) if is_literal else tokenize_templates(texts)


def _find_seed_matches(
    texts: DataFrame, items: DataFrame, max_broadcast_windows: int
) -> DataFrame:
    """Find the offsets (``shifts``) at which each document and item variant share a window."""
    # Safe to collect: at most two rows, with widths bounded by the window size.
    widths_by_mode = dict(
        items.groupBy("is_literal").agg(collect_set("width")).collect()
    ) or {True: [1]}
    position = col("position")
    width = col("width")
    max_width = max(map(max, widths_by_mode.values()))
    join_key = array(*map(_key_column, range(1, max_width + 1)))[width - 1].alias("key")
    # Skip placeholder-only windows, which would match any numeric table. They are still covered by
    # extending the nearest window with a plain word, or by the literal variant.
    has_word = array_contains(F.slice("kinds", position + 1, width), WORD)
    item_windows = materialize(
        _hash_windows(items, col("is_literal"), max_width)
        .filter((position + width <= col("item_tokens")) & has_word)
        .select(join_key, *_VARIANT_COLUMNS, "quote", position.alias("item_position"))
    )
    doc_windows = union_all(
        _hash_windows(
            _tokenize(repartition_small_input(texts), is_literal),
            lit(is_literal),
            max(widths),
        ).select(
            explode(array(*map(_key_column, sorted(widths)))).alias("key"),
            *ROW_KEY,
            position,
        )
        for is_literal, widths in widths_by_mode.items()
    )
    if item_windows.count() <= max_broadcast_windows:
        doc_windows = doc_windows.join(
            broadcast(item_windows.select("key").distinct()), "key", "left_semi"
        )
    return (
        join_summary(doc_windows, item_windows, ["key"], "inner")
        .groupBy(*_PAIR_COLUMNS, "quote")
        .agg(collect_set(col("position") - col("item_position")).alias("shifts"))
    )


def _hash_windows(
    tokenized: DataFrame, is_literal: Column, max_width: int
) -> DataFrame:
    """Return one row per start ``position``, with a window hash for each width up to ``max_width``.

    Hashes are chained, so computing all widths costs no more than computing the widest.
    """
    windows = tokenized.select("*", posexplode("kinds").alias("position", "kind"))
    prefix_key = is_literal
    for width in range(1, max_width + 1):
        kind, word = (
            get(name, col("position") + (width - 1)) for name in ("kinds", "words")
        )
        key = xxhash64(prefix_key, kind, when(kind == WORD, word))
        windows = windows.withColumn(_key_column(width), key)
        prefix_key = _key_column(width)
    return windows


def _key_column(width: int) -> str:
    return f"key_{width}"


def _find_matching_runs(
    texts: DataFrame, items: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Find every ``run`` of matching tokens at each seed's ``shift`` and the adjacent shifts.

    ``first`` and ``last`` are the run's inclusive token positions within the item.
    """
    seeds_by_doc = seeds.groupBy(*ROW_KEY, col("is_literal").alias("by_word")).agg(
        collect_list(struct(*_VARIANT_COLUMNS, "quote", "shifts")).alias("seeds")
    )
    matched_texts = filter_by_row_key(
        texts, seeds.select(ROW_KEY).distinct(), "left_semi"
    )

    def passes_verbatim_check(seed: Column) -> Column:
        return seed["quote"].isNull() | _collapse_whitespace(col("text")).contains(
            seed["quote"]
        )

    candidates = materialize(
        join_summary(
            matched_texts.dropDuplicates(ROW_KEY), seeds_by_doc, ROW_KEY, "inner"
        )
        .withColumn("seeds", evaluate_once(F.filter("seeds", passes_verbatim_check)))
        .filter(F.size("seeds") > 0)
    )
    tokenized = union_all(
        _tokenize(candidates.filter(col("by_word") == is_literal), is_literal)
        for is_literal in (True, False)
    )
    items = items.select(
        *_VARIANT_COLUMNS, *(col(c).alias(f"item_{c}") for c in ("words", "kinds"))
    )
    shift = col("shift")
    start = col("start")
    match_mask = col("agreed")

    def token_matches(kind: Column, index: Column) -> Column:
        doc_kind, word = (
            get(name, index + shift - start) for name in ("kinds", "words")
        )
        return doc_kind.eqNullSafe(kind) & (
            (kind != WORD) | (word == get("item_words", index))
        )

    def find_bounds(step: int) -> Column:
        return F.filter(
            sequence(lit(0), col("item_tokens") - 1),
            lambda index: match_mask[index]
            & ~get(match_mask, index + step).eqNullSafe(True),
        )

    def align_token(index: Column) -> Column:
        return struct(
            (index + shift).alias("position"),
            get("item_kinds", index).alias("kind"),
            get("item_words", index).alias("expected"),
            get("words", index + shift - start).alias("found"),
        )

    candidate_shifts = flatten(
        transform("shifts", lambda seed: sequence(seed - 1, seed + 1))
    )
    # Keep only the document span aligned with the item, to reduce the data passed to the join.
    doc_spans = (
        tokenized.select(*ROW_KEY, "words", "kinds", inline("seeds"))
        .withColumn("shift", explode(array_distinct(candidate_shifts)))
        .withColumn("start", greatest(shift, lit(0)))
        .withColumns(
            {c: F.slice(c, start + 1, col("item_tokens")) for c in ("words", "kinds")}
        )
    )
    return (
        join_summary(doc_spans, items, _VARIANT_COLUMNS, "inner")
        .withColumn("agreed", evaluate_once(transform("item_kinds", token_matches)))
        .select(
            "*",
            inline(arrays_zip(find_bounds(-1), find_bounds(1))).alias("first", "last"),
        )
        .withColumn("run", transform(sequence("first", "last"), align_token))
        .select(*_PAIR_COLUMNS, "shift", "first", "last", "run")
    )


def _build_alignments(runs: DataFrame) -> DataFrame:
    """Explode qualifying runs into tokens, grouping nearby shifts into one alignment (``place``).

    Each shift is a ``part`` of its alignment. A null ``part`` denotes the merged alignment, which
    takes each item token from the longest run that contains it.
    """
    shift = col("shift")
    first = col("first")
    last = col("last")
    is_full = last - first + 1 >= col("width")
    by_shift = Window.partitionBy(_PAIR_COLUMNS).orderBy(shift)
    neighbours = collect_list(when(is_full, struct(shift, first, last))).over(
        by_shift.rangeBetween(-1, 1)
    )

    def extends_full_run(full_run: Column) -> Column:
        """Check whether a run extends ``full_run`` across one inserted or deleted token."""
        shift_delta = shift - full_run["shift"]
        after = full_run["last"] + when(shift_delta > 0, 1).otherwise(2)
        before = full_run["first"] - when(shift_delta < 0, 1).otherwise(2)
        return (shift_delta != 0) & (
            after.between(first, last) | before.between(first, last)
        )

    is_near_previous = shift - lag(shift).over(by_shift) < col("width")
    by_length = Window.partitionBy(
        *_PAIR_COLUMNS, "place", col("position") - shift
    ).orderBy(first - last, shift)
    parts = when(row_number().over(by_length) == 1, array(shift, lit(None)))
    return (
        runs.withColumn("neighbours", neighbours)
        .filter(is_full | exists("neighbours", extends_full_run))
        .withColumn("opening", when(~is_true(is_near_previous), shift))
        .withColumn("place", F.max("opening").over(by_shift))
        .select(*_PAIR_COLUMNS, "place", shift, first, last, inline("run"))
        .withColumn("parts", parts.otherwise(array(shift)))
        .withColumn("part", explode("parts"))
    )


def _select_leaks(alignments: DataFrame, window: int, leak_tokens: int) -> DataFrame:
    """Select sufficiently long, distinctive, consistent alignments of each item's best variant."""
    kind = col("kind")

    def count_distinct(condition: Column, *values: Column) -> Column:
        return F.size(collect_set(when(condition, concat_ws("=", *values))))

    is_slot = kind.isin(NUMBER, NAME, UNIT)
    is_name = kind == NAME
    expected, found = (translate(column, "-", " ") for column in ("expected", "found"))
    # A heading directly before an item is tokenized as part of the item's leading name.
    is_unchanged = (found == expected) | (
        is_name & found.endswith(concat(lit(" "), expected))
    )
    old, new = (
        when(is_name, substring_index(value, " ", 1)).otherwise(value)
        for value in (expected, when(is_unchanged, expected).otherwise(found))
    )
    has_consistent_slots = count_distinct(is_slot, old, new) == count_distinct(
        is_slot, old
    )
    has_distinct_names = count_distinct(is_name, old, new) == count_distinct(
        is_name, new
    )
    # A part that qualifies on its own is still a leak even if values across a gap are inconsistent.
    part_rank = row_number().over(
        Window.partitionBy(*_PAIR_COLUMNS, "place").orderBy(
            desc("is_consistent"),
            desc("matched_tokens"),
            "reparameterised",
            "first_token",
        )
    )
    # Choose the item variant with the fewest unmatched tokens.
    n_matched = col("matched_tokens")
    penalties = (
        col("item_tokens") - n_matched,
        ~col("is_consistent"),
        col("reparameterised"),
    )
    sort_key = struct(*penalties, "is_literal", -n_matched, "reading")
    best_variant = F.min(sort_key).over(Window.partitionBy(_ITEM_COLUMNS))["reading"]
    min_tokens = least("item_tokens", lit(leak_tokens))
    is_long_enough = col("matched_tokens") >= min_tokens
    is_distinctive = (col("plain_words") * 2 >= window) | (
        col("unchanged") >= min_tokens
    )
    return (
        alignments.groupBy(*_PAIR_COLUMNS, "place", "part")
        .agg(
            F.min("position").alias("first_token"),
            F.size(collect_set("position")).alias("matched_tokens"),
            count_if(kind == WORD).alias("plain_words"),
            count_if(is_unchanged).alias("unchanged"),
            bool_or(~is_unchanged).alias("reparameterised"),
            (has_consistent_slots & has_distinct_names).alias("is_consistent"),
        )
        .filter(is_long_enough & is_distinctive)
        .withColumn("rank", part_rank)
        .filter(col("rank") == 1)
        .withColumn("best", best_variant)
        .filter((col("reading") == col("best")) & col("is_consistent"))
        .select(*ROW_KEY, "item_id", "first_token", "matched_tokens", "reparameterised")
    )
