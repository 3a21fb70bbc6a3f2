"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement, product

import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat_ws, format_string, xxhash64

from staffledger.llm import line_dedup, queries, word_edits
from staffledger.llm import line_fingerprints as fingerprinting
from staffledger.llm.execution import select_keyed_texts, materialize
from staffledger.llm.line_dedup import (
    LineSearchConfig,
    bucket_members,
    find_candidate_pairs,
    drop_duplicate_lines,
    remove_duplicate_lines,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_connected_components,
    generate_text,
    stashed_plans,
    words,
)
from tests.support import (
    to_multiset,
    collect_by_key,
    get_final_plan,
    make_dataframe,
    collect_rows,
)


def simhash(segment):
    """Return the bitwise majority of three word hashes as a signed 64-bit integer."""
    hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in segment]
    bits = sum(
        (sum(value >> bit & 1 for value in hashes) >= 2) << bit for bit in range(64)
    )
    return bits - (bits >> 63 << 64)


def compute_fingerprints(spark, lines, **options):
    return fingerprinting.compute_line_fingerprints(
        select_keyed_texts(documents(spark, lines)), 0.8, **options
    )


def word_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for column, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[column + 1] + 1,
                    prev_row[column] + (left_word != right_word),
                )
            )
    return row[-1]


def are_similar(left, right):
    left, right = left.split(), right.split()
    return 5 * word_edit_distance(left, right) <= max(len(left), len(right))


def test_each_block_matches_segment_simhash(spark):
    line = words(30, "line")
    blocks = collect_by_key(
        compute_fingerprints(spark, {1: " ".join(line)}, all_blocks=True),
        "position",
        "block",
    )
    assert len(blocks) == len(line)
    assert all(
        blocks[i] == simhash(line[i - 1 : i + 2]) for i in range(1, len(line) - 1)
    )


def test_retained_block_count_scales_with_allowed_edits(spark):
    lines = [
        generate_text(length, f"{length} {n}")
        for length in (3, 6, 30, 300, 3000)
        for n in range(40)
    ]
    counts_df = (
        compute_fingerprints(spark, enumerate(lines))
        .groupBy("length")
        .agg(F.count("block").alias("n"))
    )
    mean_blocks = {
        length: count / 40
        for length, count in collect_by_key(counts_df, "length", "n").items()
    }
    assert mean_blocks == {3: 0, 6: 6, 30: 30, 300: 300, 3000: 3000}


def test_clusters_match_brute_force(spark):
    rng = random.Random(4)
    template = generate_text(20, "template")
    outliers = [
        replace_words(template, *rng.sample(range(10, 20), 8)) for _ in range(8)
    ]
    lines = [
        *(
            replace_words(template, *rng.sample(range(20), rng.randint(1, 5)))
            for _ in range(50)
        ),
        *(
            replace_words(outlier, *rng.sample(range(10, 20), 2))
            for outlier in outliers * 3
        ),
        *(
            f"{generate_text(rng.randint(1, 6), outlier)} {outlier}"
            for outlier in outliers
        ),
    ]
    rng.shuffle(lines)
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if are_similar(lines[i], lines[j])
    ]
    representatives = set(
        reference_connected_components(range(len(lines)), edges).values()
    )
    doc_starts = range(0, len(lines), 2)
    docs = documents(
        spark, {start: "\n".join(lines[start : start + 2]) for start in doc_starts}
    )
    result = remove_duplicate_lines(docs, exhaustive=True, block_lines=5)
    assert collect_by_key(result, "doc_id", "text") == {
        start: "\n".join(lines[i] for i in (start, start + 1) if i in representatives)
        for start in doc_starts
    }


@pytest.mark.parametrize("sizes", [{}, {"bucket_lines": 1, "block_lines": 20}])
def test_clusters_match_brute_force_when_lines_share_only_large_buckets(spark, sizes):
    rng = random.Random(5)
    phrases = [generate_text(4, seed) for seed in range(5)]
    lines = [" ".join(rng.choices(phrases, k=rng.randint(3, 4))) for _ in range(400)]
    lines = [
        f"{line} {generate_text(rng.randint(1, 3), 100 + i)}"
        for i, line in enumerate(lines)
    ]
    pairs = combinations(range(len(lines)), 2)
    edges = [(i, j) for i, j in pairs if are_similar(lines[i], lines[j])]
    component_ids = reference_connected_components(range(len(lines)), edges)
    result = remove_duplicate_lines(documents(spark, enumerate(lines)), **sizes)
    assert collect_by_key(result, "doc_id", "n_removed") == {
        i: int(component_ids[i] != i) for i in component_ids
    }


def with_random_edits(line, n_edits, vocabulary, rng):
    variant = list(line)
    for _ in range(n_edits):
        position = rng.randrange(len(variant))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 1), (1, len(variant) == 1)])
        variant[position : position + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    return variant


@pytest.mark.parametrize("tenths", [8, 6, 4])
def test_exhaustive_search_finds_all_pairs_near_threshold(spark, tenths):
    rng, lines = random.Random(tenths), []
    vocabulary = [
        word[: rng.randint(1, 7)] for word in generate_text(150, "vocabulary").split()
    ]
    for length in [*range(1, 50), *[1, 2, 3] * 5]:
        line = rng.choices(vocabulary, k=length)
        max_edits = length * (10 - tenths) // 10
        lines += [line, with_random_edits(line, max_edits + 1, vocabulary, rng)]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if 10 * word_edit_distance(left, right)
        <= (10 - tenths) * max(len(left), len(right))
    ]
    component_ids = reference_connected_components(range(len(lines)), edges)
    docs = documents(spark, enumerate(map(" ".join, lines)))
    result = remove_duplicate_lines(docs, tenths / 10, exhaustive=True)
    assert collect_by_key(result, "doc_id", "n_removed") == {
        i: int(component_ids[i] != i) for i in component_ids
    }


def test_edit_similarity_matches_reference_on_random_edits(spark):
    rng, pairs = random.Random(1), []
    for size in (3, 300):
        vocabulary = [*words(size, size), "é", "语"]
        for length in rng.choices(range(1, 130), k=150):
            line = rng.choices(vocabulary, k=length)
            rotation = rng.choice([0, 0, length // 12])
            variant = with_random_edits(
                line, rng.randint(0, length // 3 + 1), vocabulary, rng
            )
            pairs.append((line, variant[rotation:] + variant[:rotation]))
    is_similar = word_edits.are_similar(col("one"), col("other"), 0.8)
    actual = collect_rows(
        make_dataframe(spark, "one array<string>, other array<string>", pairs),
        is_similar,
    )
    assert actual == [(are_similar(*map(" ".join, pair)),) for pair in pairs]


def test_positional_edit_count_is_upper_bound_and_exact_for_single_edit(spark):
    lines = [
        list(line) for length in range(1, 6) for line in product("ab", repeat=length)
    ]
    pairs_df = make_dataframe(
        spark, "one array<string>, other array<string>", list(product(lines, lines))
    )
    edit_count_col = word_edits._count_positional_edits(col("one"), col("other"))
    for left, right, n_edits in collect_rows(pairs_df, "one", "other", edit_count_col):
        distance = word_edit_distance(left, right)
        assert n_edits == distance if distance <= 1 else n_edits >= distance


def measure_recall_at_threshold(spark):
    """Return dedup recall per line length after applying the maximum allowed random edits."""
    rng, vocabulary, docs = random.Random(2), words(5000, "vocabulary"), {}
    vocabulary = [word[: rng.randint(2, 7)] for word in vocabulary]
    for length in (5, 10, 20, 100, 400):
        lines = [rng.choices(vocabulary, k=length) for _ in range(110)]
        pairs = [
            (line, with_random_edits(line, length // 5, vocabulary, rng))
            for line in lines
        ]
        # Skip pairs whose edits cancel out: exact duplicates do not exercise the fuzzy search.
        fuzzy_pairs = [(line, variant) for line, variant in pairs if line != variant][
            :100
        ]
        for doc_id, doc_lines in zip((-length, length), zip(*fuzzy_pairs)):
            docs[doc_id] = "\n".join(map(" ".join, doc_lines))
    removed = collect_by_key(
        remove_duplicate_lines(documents(spark, docs)), "doc_id", "n_removed"
    )
    return [count / 100 for doc_id, count in removed.items() if doc_id > 0]


def test_recall_at_threshold_is_high_for_all_line_lengths(spark):
    assert min(measure_recall_at_threshold(spark)) >= 0.95


@pytest.mark.parametrize("in_parts", [False, True])
def test_detects_near_duplicates_sharing_only_short_words(spark, monkeypatch, in_parts):
    def make_line(seed, suffix):
        indexed_words = enumerate(words(5 * (1 + seed % 12), seed))
        return " ".join(
            word + suffix * 30 if i % 5 == 2 else word[:3] for i, word in indexed_words
        )

    if in_parts:
        monkeypatch.setattr(line_dedup, "_WORDS_WORTH_A_PART", 1)
    first, second = (
        "\n".join(make_line(seed, suffix) for seed in range(300)) for suffix in "xy"
    )
    deduped_df = drop_duplicate_lines(documents(spark, {1: first, 2: second}))
    assert collect_by_key(deduped_df, "doc_id", "text") == {1: first}


def test_recall_is_zero_without_simhash(spark, monkeypatch):
    line_position_hash = xxhash64("line", "position")
    monkeypatch.setattr(
        fingerprinting, "segment_simhash", lambda *_: line_position_hash
    )
    assert max(measure_recall_at_threshold(spark)) == 0


def test_distinct_words_are_not_treated_as_equal(spark):
    # Each pair differs in two of six words, so one false word match would make it a near duplicate.
    def make_line_col(marker):
        return format_string(f"a%1$d b%1$d c%1$d d%1$d {marker}%1$d %1$d{marker}", "id")

    lines_df = spark.range(40_000).select(
        "id", concat_ws("\n", make_line_col("x"), make_line_col("y"))
    )
    assert (
        remove_duplicate_lines(lines_df.toDF("doc_id", "text"))
        .where("n_removed > 0")
        .isEmpty()
    )


def test_candidate_pairs_scale_linearly_for_lines_sharing_a_phrase(spark):
    def count_candidate_pairs(n_lines):
        phrase = "copyright international publishers association all rights reserved"
        lines = enumerate(
            f"{generate_text(12, seed)} {phrase}" for seed in range(n_lines)
        )
        members_df = materialize(bucket_members(compute_fingerprints(spark, lines)))
        return find_candidate_pairs(members_df, LineSearchConfig()).count()

    small_count = count_candidate_pairs(2000)
    large_count = count_candidate_pairs(8000)
    assert 0 < small_count <= 3 * 2000 and large_count <= 4.5 * small_count


def test_clusters_lines_sharing_a_passage_with_linear_pair_count(spark, monkeypatch):
    pair_counts = []
    original_links = line_dedup._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_links", links_spy)
    prefix_lengths = {
        doc_id: 1 + doc_id % 15 + 30 * (doc_id % 4) for doc_id in range(1200)
    }
    lines = {
        doc_id: f"{generate_text(n, doc_id)} {generate_text(60, 'passage')}"
        for doc_id, n in prefix_lengths.items()
    }
    removed = collect_by_key(
        remove_duplicate_lines(documents(spark, lines)), "doc_id", "n_removed"
    )
    assert removed == {
        doc_id: int(doc_id > 0 and n <= 15) for doc_id, n in prefix_lengths.items()
    }
    assert sum(pair_counts) <= 3 * len(lines)


def test_short_common_phrase_does_not_generate_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_links = line_dedup._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_links", links_spy)
    lines = {
        doc_id: f"{generate_text(4, 'phrase')} {generate_text(56, doc_id)}"
        for doc_id in range(200)
    }
    lines[200] = replace_words(lines[7], *range(4, 52, 4))
    removed = collect_by_key(
        remove_duplicate_lines(documents(spark, lines)), "doc_id", "n_removed"
    )
    assert removed == {doc_id: int(doc_id == 200) for doc_id in lines}
    assert sum(pair_counts) == 1


def test_bucket_members_scans_and_shuffles_once(spark):
    lines = enumerate(
        f"{generate_text(8, 'phrase')} {generate_text(2, seed)}" for seed in range(20)
    )
    plan = get_final_plan(bucket_members(compute_fingerprints(spark, lines)))
    assert [plan.count(f"- {operator}") for operator in ("FileScan", "Exchange")] == [
        1,
        1,
    ]


def test_skewed_bucket_members_match_single_task_result(spark):
    rng = random.Random(6)
    phrases = [generate_text(5, seed) for seed in range(30)]
    lines = [" ".join(rng.choices(phrases, k=rng.randint(1, 4))) for _ in range(200)]
    fingerprints_df = compute_fingerprints(spark, enumerate(lines))
    members = collect_rows(bucket_members(fingerprints_df))
    partitions = [
        collect_rows(line_dedup._get_skewed_bucket_members(fingerprints_df, 0.8, i, 2))
        for i in range(2)
    ]
    assert all(partitions) and to_multiset(
        partitions[0] + partitions[1]
    ) == to_multiset(members)
    assert {(row[0], row[-1]) for row in members} == set(
        Counter(row[0] for row in members).items()
    )


def test_deduplicates_skewed_bucket_without_single_task_bottleneck(spark, monkeypatch):
    max_bucket_sizes = []

    def bucket_members_spy(df, *args):
        max_bucket_sizes.append(
            df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return bucket_members(df, *args)

    monkeypatch.setattr(line_dedup, "bucket_members", bucket_members_spy)
    skewed_lines = [f"{generate_text(4, 'phrase')} {i}" for i in range(12_000)]
    pair = [generate_text(10, "pair"), replace_words(generate_text(10, "pair"), 3)]
    docs = documents(spark, {1: "\n".join(skewed_lines), 2: "\n".join(pair)})
    assert collect_by_key(remove_duplicate_lines(docs), "doc_id", "text") == {
        1: skewed_lines[0],
        2: pair[0],
    }
    assert max_bucket_sizes == [2]


def test_length_bitmask_covers_every_length_in_range(spark):
    lengths = [0, 1, 2, 3, 4, 5, 8, 63, 64, 65, 1448, 1449, 2000, 2**31 - 1]
    rows = list(combinations_with_replacement(lengths, 3))
    ranges_df = make_dataframe(spark, "shortest int, length int, longest int", rows)
    shortest, length, longest = map(col, ranges_df.columns)
    length_mask, range_mask = (
        line_dedup._length_bitmask(*bounds)
        for bounds in [(length,) * 2, (shortest, longest)]
    )
    assert collect_rows(ranges_df, bit_count(length_mask.bitwiseAND(range_mask))) == [
        (1,)
    ] * len(rows)


def with_two_more_words(line):
    rng, tokens = random.Random(line), line.split()
    for word in generate_text(2, line).split():
        tokens.insert(rng.randint(0, len(tokens)), word)
    return " ".join(tokens)


BASE_TEXT = "\n".join(
    generate_text(length, f"plain {length}") for length in range(24, 200)
)
EXTENDED_TEXT = "\n".join(map(with_two_more_words, BASE_TEXT.split("\n")))
NOTICE = generate_text(10, "notice")
OTHER = generate_text(10, "other")
LONG = generate_text(200_000, "long")
MANY_LINES_TEXT = "\n".join(generate_text(6, seed) for seed in range(20_000))
INVOICES = "the invoice total is 231 euros\nthe invoice total is 203 dollars"
NEAR_DUPLICATE_BASE = generate_text(80, "flooded")
NEAR_DUPLICATE_LINES = "\n".join(
    replace_words(NEAR_DUPLICATE_BASE, *positions)
    for positions in list(combinations(range(80), 2))[:3000]
)
# Case name -> (input rows, expected (remaining text, total lines, removed lines) for each row).
CASES = {
    "first stays": (
        [(1, f"{NOTICE}\nown line\n{NOTICE}")],
        [(f"{NOTICE}\nown line", 3, 1)],
    ),
    "normalised": (
        [(2, f" {NOTICE.upper().replace(' ', ',  ')}!\r\nÉté.")],
        [("Été.", 2, 1)],
    ),
    "other scripts": (
        [(3, "«ÉTÉ»\n今天天气很好呀\n今天天气很好啊。")],
        [("今天天气很好呀", 3, 2)],
    ),
    "two words of ten": ([(4, replace_words(NOTICE, 0, 9))], [("", 1, 1)]),
    "a word more": ([(5, f"{NOTICE} today")], [("", 1, 1)]),
    "three words of ten": (
        [(6, OTHER), (7, replace_words(OTHER, 7, 8, 9))],
        [(OTHER, 1, 0), (replace_words(OTHER, 7, 8, 9), 1, 0)],
    ),
    "no words": ([(8, "\n---\n\n---\n")], [("\n---\n\n---\n", 5, 0)]),
    "null and empty": ([(9, None), (10, "")], [(None, 0, 0), ("", 1, 0)]),
    "null id": ([(None, NOTICE)], [(NOTICE, 1, 0)]),
    "repeated row": ([(11, f"mine\n{NOTICE}")] * 2, [("mine", 2, 1)] * 2),
    "repeated id": (
        [(12, f"{NOTICE}\nleft"), (12, "right\nhere")],
        [("left", 2, 1), ("right\nhere", 2, 0)],
    ),
    "long line": (
        [(13, LONG), (14, replace_words(LONG, 199_999))],
        [(LONG, 1, 0), ("", 1, 1)],
    ),
    "long line, shifted": (
        [(18, f"so {LONG}"), (19, f"{generate_text(90, 1)} {LONG}")],
        [("", 1, 1)] * 2,
    ),
    "other values": ([(20, INVOICES)], [(INVOICES, 2, 0)]),
    "a line that repeats itself": (
        [(21, "buy it now " * 300), (22, "buy it now " * 280)],
        [("buy it now " * 300, 1, 0), ("", 1, 1)],
    ),
    "a flood of variants": (
        [(23, f"{NEAR_DUPLICATE_BASE}\n{NEAR_DUPLICATE_LINES}")],
        [(NEAR_DUPLICATE_BASE, 3001, 3000)],
    ),
    "two words anywhere": (
        [(16, BASE_TEXT), (17, EXTENDED_TEXT)],
        [(BASE_TEXT, 176, 0), ("", 176, 176)],
    ),
    "many lines": (
        [(15, f"{MANY_LINES_TEXT}\n{MANY_LINES_TEXT}")],
        [(MANY_LINES_TEXT, 40_000, 20_000)],
    ),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [row for rows, _ in CASES.values() for row in rows]
    return remove_duplicate_lines(documents(spark, rows))


@pytest.fixture(scope="module")
def results(cleaned):
    return collect_rows(cleaned)


@pytest.mark.parametrize("case", CASES)
def test_returns_expected_text_and_line_counts(results, case):
    rows, expected = CASES[case]
    doc_ids = {doc_id for doc_id, _ in rows}
    assert to_multiset(row[1:] for row in results if row[0] in doc_ids) == to_multiset(
        expected
    )


def test_plans_contain_no_python_udfs(spark):
    with stashed_plans() as plans:
        plans.append(
            get_final_plan(remove_duplicate_lines(documents(spark, {1: NOTICE})))
        )
    assert not any(
        keyword in "".join(plans) for keyword in ("Python", "Pandas", "MapInArrow")
    )


def test_drop_duplicate_lines_preserves_columns_and_drops_only_emptied_documents(spark):
    docs = documents(spark, {1: "a\nb", 2: "A\n\nB", 3: "b\nc", 4: "", 5: None})
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_key(deduped_df, "doc_id", "text", "lines") == {
        doc_id: (text, "extra")
        for doc_id, text in {1: "a\nb", 3: "c", 4: "", 5: None}.items()
    }


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()


def find_all_similar_pairs(lines):
    """Yield the index pairs of all similar lines using prefix filtering.

    Two lines within e edits share one of the e + 1 rarest words of each, so no pair is missed.
    """
    inverted_index = defaultdict(set)
    frequency = Counter(word for line in lines for word in line)
    for line_id, line in enumerate(lines):
        for word in sorted(line, key=lambda word: (frequency[word], word))[
            : len(line) // 4 + 1
        ]:
            inverted_index[word].add(line_id)
    for i, j in {
        pair
        for line_ids in inverted_index.values()
        for pair in combinations(sorted(line_ids), 2)
    }:
        shorter, longer = sorted((lines[i], lines[j]), key=len)
        unmatched_words = Counter(longer) - Counter(shorter)
        max_edits = len(longer) // 5
        if (
            unmatched_words.total() <= max_edits
            and word_edit_distance(shorter, longer) <= max_edits
        ):
            yield i, j


def test_fuzzy_line_dedup_query_has_no_false_positives_and_high_recall(
    spark, medium_dir
):
    def collect_tokenised_lines(df):
        raw_lines = "\n".join(
            text for _, text in sorted(collect_rows(df, "doc_id", "text"))
        ).split("\n")
        tokenised = (
            tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))
            for line in raw_lines
        )
        return list(filter(None, tokenised))

    lines = list(
        dict.fromkeys(
            collect_tokenised_lines(
                queries.read_corpus_table(spark, medium_dir, "documents")
            )
        )
    )
    component_ids = reference_connected_components(
        range(len(lines)), list(find_all_similar_pairs(lines))
    )
    duplicates = {line for i, line in enumerate(lines) if component_ids[i] != i}
    remaining = collect_tokenised_lines(queries.fuzzy_line_dedup(spark, medium_dir))
    false_negatives = duplicates.intersection(remaining)
    assert remaining == [
        line for line in lines if line in false_negatives or line not in duplicates
    ]
    assert len(false_negatives) <= len(duplicates) / 100
