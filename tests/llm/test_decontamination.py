"""Test that verbatim and reparameterized benchmark items are flagged and near misses are not."""

import random
import re
from itertools import groupby, product

import pytest

from staffledger.llm import queries
from staffledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    stashed_plans,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, collect_by_key, make_dataframe, collect_rows

# All questions are synthetic.
RACE_TEMPLATE = (
    "{0} runs {2} {4} every morning while {1} runs {3} {4} every evening. If {5} keeps running "
    "{2} {4} for a whole season, how much farther does {0} get than {1}?"
)
QUESTION = RACE_TEMPLATE.format("Alice", "Bruno", 5, 3, "km", "she")
SHORT = "Which planet has the most moons of all?"
SUMS = "2 + 3 = 5, 4 + 7 = 11, so 6 + 8 = ?"
MARKET_QUESTION = (
    "Mary Smith went out and paid $12.50 for 4 kg of rice at the market near her house. What does "
    "1 kg cost?"
)
SPEED_TEMPLATE = "{} ran {} km in {} minutes. What was {} average speed?"
LAPS_TEMPLATE = "{} swam {} km in {} hours and {} miles in {} days"
MEAN_TEMPLATE = "What is the mean of {}?"
RIDDLE_WORDS = words(16, "riddle")
TEN_WORDS = words(10, "ten")
AUTHOR = "Who wrote Pride and Prejudice?"
BIRTH = "Where was Martin Luther King born?"
GERMAN_SENTENCE = "Der Hund jagt die Katze durch den Garten und die Maus in das Haus"
PASSAGE = words(40, "passage")
BENCHMARK_ITEMS = [
    *[
        (1, QUESTION),
        (1, QUESTION),
        (3, SHORT),
        (2, SHORT),
        (4, SUMS),
        (None, " ".join(PASSAGE)),
    ],
    *[(5, None), (6, ""), (7, "Yes."), (8, MARKET_QUESTION)],
    *[
        (9, SPEED_TEMPLATE.format("Tom", 5, 20, "his")),
        (10, LAPS_TEMPLATE.format("Tom", 1, 2, 3, 4)),
    ],
    (11, MEAN_TEMPLATE.format(list(range(10, 20)))),
    *[
        (12, " ".join(RIDDLE_WORDS)),
        (13, AUTHOR),
        (14, BIRTH),
        (15, GERMAN_SENTENCE),
        (16, " ".join(TEN_WORDS)),
    ],
    *[(17, "name one novel that was written by Jane Austen"), (18, "9 * 8 = 72")],
]

UNCONTAMINATED_RESULT = (False, 0, None, 0, False)
# Each case is (text, (contaminated, leak count, item ID, matched token count, altered)).
CASES = {
    "verbatim": (f"Quiz time. {QUESTION} Good luck!", (True, 1, 1, 31, False)),
    "other values": (
        RACE_TEMPLATE.format("Omar", "Li", "12.5", "ten", "miles", "he"),
        (True, 1, 1, 31, True),
    ),
    "longer values": (
        RACE_TEMPLATE.format(
            "Jean Paul", "Li Wei-Ming", "twenty-five", "3 million", "feet", "he"
        ),
        (True, 1, 1, 31, True),
    ),
    "a full name, then its first word": (
        RACE_TEMPLATE.format("Omar", "Li", 5, 3, "km", "he").replace(
            "Omar", "Omar Haddad", 1
        ),
        (True, 1, 1, 31, True),
    ),
    "a shorter name": (
        MARKET_QUESTION.replace("Mary Smith", "Bo"),
        (True, 1, 8, 22, True),
    ),
    "a name across lines": (
        MARKET_QUESTION.replace(" ", "\n", 1),
        (True, 1, 8, 22, False),
    ),
    "a full name in upper case": (MARKET_QUESTION.upper(), (True, 1, 8, 23, False)),
    "title case": (MARKET_QUESTION.title(), (True, 1, 8, 19, False)),
    "under a heading": (f"Weekly Quiz\n{QUESTION}", (True, 1, 1, 31, False)),
    "two long numbers for one": (
        QUESTION.replace("5", "twenty-one", 1).replace("5", "twenty-two"),
        UNCONTAMINATED_RESULT,
    ),
    "other layout": (QUESTION.upper().replace(" ", " |\n"), (True, 1, 1, 31, False)),
    "lower case": (QUESTION.lower(), (True, 1, 1, 31, False)),
    "twice": (f"{QUESTION} {QUESTION}", (True, 2, 1, 31, False)),
    "one name for two": (
        RACE_TEMPLATE.format("Omar", "Omar", 5, 3, "km", "he"),
        UNCONTAMINATED_RESULT,
    ),
    "two numbers for one": (QUESTION.replace("5", "9", 1), UNCONTAMINATED_RESULT),
    "two units for one": (QUESTION.replace("km", "kg", 1), UNCONTAMINATED_RESULT),
    "short item, tied": (SHORT, (True, 2, 2, 8, False)),
    "short item under a heading": (f"Weekly Quiz\n{SHORT}", (True, 2, 2, 8, False)),
    "part of a short item": (
        "Which planet has the most moons, then?",
        UNCONTAMINATED_RESULT,
    ),
    "mostly numbers": (SUMS, (True, 1, 4, 9, False)),
    "other numbers only": ("1 2 3 4 5 6 so 7 8", UNCONTAMINATED_RESULT),
    "dense in values": (
        SPEED_TEMPLATE.format("Ann", 7, 30, "her"),
        (True, 1, 9, 12, True),
    ),
    "dense in values throughout": (
        LAPS_TEMPLATE.format("Ann", 5, 6, 7, 8),
        (True, 1, 10, 13, True),
    ),
    "a long list of values": (
        MEAN_TEMPLATE.format(list(range(30, 40))),
        (True, 1, 11, 15, True),
    ),
    "the values of another question": (
        "Ann ran 7 km in 30 minutes. What was her name?",
        UNCONTAMINATED_RESULT,
    ),
    "a word added": (
        " ".join([*RIDDLE_WORDS[:8], "so", *RIDDLE_WORDS[8:]]),
        (True, 1, 12, 16, False),
    ),
    "a word dropped": (
        " ".join(RIDDLE_WORDS[:8] + RIDDLE_WORDS[9:]),
        (True, 1, 12, 15, False),
    ),
    "a word added early": (
        " ".join([*RIDDLE_WORDS[:4], "so", *RIDDLE_WORDS[4:]]),
        (True, 1, 12, 16, False),
    ),
    "a word dropped late": (
        " ".join(RIDDLE_WORDS[:11] + RIDDLE_WORDS[12:]),
        (True, 1, 12, 15, False),
    ),
    "halves far apart": (
        " ".join([*RIDDLE_WORDS[:8], generate_text(20, 3), *RIDDLE_WORDS[8:]]),
        UNCONTAMINATED_RESULT,
    ),
    "twelve tokens around a gap": (
        " ".join(RIDDLE_WORDS[:6] + RIDDLE_WORDS[7:13]),
        UNCONTAMINATED_RESULT,
    ),
    "thirteen tokens": (" ".join(PASSAGE[9:22]), (True, 1, None, 13, False)),
    "twelve tokens": (" ".join(PASSAGE[9:21]), UNCONTAMINATED_RESULT),
    "at the end of a long text": (
        f"{generate_text(200_000, 1)} {QUESTION}",
        (True, 1, 1, 31, False),
    ),
    "five words": (f"Tonight: {AUTHOR} Call us.", (True, 1, 13, 5, False)),
    "five words in lower case": (AUTHOR.lower(), (True, 1, 13, 5, False)),
    "five words with other names": (
        "Who wrote Romeo and Juliet?",
        UNCONTAMINATED_RESULT,
    ),
    "short but for its name": (f"So: {BIRTH}", (True, 1, 14, 6, False)),
    "a name that runs on": (
        "Name one novel that was written by Jane Austen\nAnswer: Emma",
        (True, 1, 17, 9, False),
    ),
    "ten words and one added": (
        " ".join([*TEN_WORDS[:5], "so", *TEN_WORDS[5:]]),
        (True, 1, 16, 10, False),
    ),
    "nouns with capitals": (GERMAN_SENTENCE, (True, 1, 15, 14, False)),
    "other nouns with capitals": (
        "Der Minister jagt die Opposition durch den Bundestag und die Presse in das Chaos",
        UNCONTAMINATED_RESULT,
    ),
    "one word, quoted": ("Is it so? Yes. It is.", (True, 1, 7, 1, False)),
    "a short sum": ("Indeed 9 * 8\n= 72.", (True, 1, 18, 3, False)),
    "the numbers of a short sum": ("Version 9.8.72 is out.", UNCONTAMINATED_RESULT),
    "one word in passing": ("Oh yes, it is.", UNCONTAMINATED_RESULT),
    "empty": ("", UNCONTAMINATED_RESULT),
    "null": (None, UNCONTAMINATED_RESULT),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_dataframe(spark, "item_id bigint, text string", items)
    )


@pytest.fixture(scope="module")
def flagged(spark):
    docs_df = documents(spark, enumerate(text for text, _ in CASES.values()))
    return flag_contamination(docs_df, benchmark(spark))


@pytest.fixture(scope="module")
def results(flagged):
    return collect_by_key(flagged, *flagged.columns)


@pytest.mark.parametrize(("key", "case"), list(enumerate(CASES)))
def test_contamination_flags_match_expected(results, key, case):
    assert results[key] == CASES[case][1]


def test_plan_uses_broadcast_semi_join_without_python_udfs(spark):
    with stashed_plans() as plans:
        flag_contamination(documents(spark, {1: QUESTION}), benchmark(spark))
    plan = "".join(plans)
    assert re.search(r"BroadcastHashJoin \[key.*LeftSemi", plan)
    assert not any(
        node in plan for node in ("Python", "Pandas", "MapInArrow", "NestedLoop")
    )


SLOT_VALUES = {
    "number": ["3", "7", "12", "40"],
    "name": ["Ann", "Omar", "Lena", "Piet"],
    "unit": ["km", "kg", "hours", "miles"],
}
SLOT_KIND_BY_VALUE = {
    value: kind for kind, values in SLOT_VALUES.items() for value in values
}


def reference_alignments(item, text, kinds):
    """Find qualifying token runs at every offset and group nearby offsets into alignments."""
    window_size = len(item) if len(item) < 6 else min((len(item) + 1) // 2, 6)
    masked_item, masked_text = (
        [kinds.get(word, word) for word in side] for side in (item, text)
    )
    token_at, runs = dict(enumerate(masked_text)), []
    for offset in range(-len(item), len(text)):
        matches = [
            token_at.get(pos + offset) == token for pos, token in enumerate(masked_item)
        ]
        groups = groupby(range(len(item)), matches.__getitem__)
        runs += [(offset, list(run)) for is_match, run in groups if is_match]
    seed_runs = [(offset, run) for offset, run in runs if len(run) >= window_size]
    adjacent = {
        (offset + step, pos)
        for offset, run in seed_runs
        for step, pos in [
            (1, run[-1] + 1),
            (1, run[0] - 2),
            (-1, run[-1] + 2),
            (-1, run[0] - 1),
        ]
    }
    alignments = []
    for offset, run in runs:
        if len(run) >= window_size or any((offset, pos) in adjacent for pos in run):
            if not alignments or offset - alignments[-1][-1][0] >= window_size:
                alignments.append([])
            alignments[-1].append((offset, run))
    return alignments


def reference_alignment_outcomes(item, text, kinds, alignment):
    """Yield (is_inconsistent, gap count) for the alignment and each offset, if long enough."""
    for candidate in (
        alignment,
        *(list(group) for _, group in groupby(alignment, lambda run: run[0])),
    ):
        runs_by_length = sorted(candidate, key=lambda run: (len(run[1]), -run[0]))
        aligned = {pos: pos + offset for offset, run in runs_by_length for pos in run}
        pairs = [
            (item[item_pos], text[text_pos]) for item_pos, text_pos in aligned.items()
        ]
        n_matched = len(set(aligned.values()))
        min_tokens = min(len(item), 13)
        n_literal = sum(a not in kinds for a, _ in pairs)
        n_exact = sum(a == b for a, b in pairs)
        slots = {(old, new) for old, new in pairs if old in kinds}
        names = {(new, old) for old, new in slots if kinds[old] == "name"}
        if n_matched >= min_tokens and (n_literal >= 3 or n_exact >= min_tokens):
            is_inconsistent = len(dict(slots)) < len(slots) or len(dict(names)) < len(
                names
            )
            yield is_inconsistent, len(item) - n_matched


def reference_is_contaminated(item, text):
    best_outcomes = [
        min(outcomes)[::-1]
        for kinds in ([{}, SLOT_KIND_BY_VALUE] if len(item) >= 6 else [{}])
        for alignment in reference_alignments(item, text, kinds)
        if (
            outcomes := list(reference_alignment_outcomes(item, text, kinds, alignment))
        )
    ]
    return bool(best_outcomes) and not min(best_outcomes)[1]


def test_matches_python_reference_on_randomly_mutated_items(spark):
    rng = random.Random(6)
    vocabulary = words(25, "vocabulary")
    items = []
    texts = []
    for length in [*range(3, 28)] * 2:
        # Put slot values only at odd positions, since adjacent values could merge into one.
        item = [
            rng.choice(
                list(SLOT_KIND_BY_VALUE)
                if pos % 2 and rng.random() < 0.6
                else vocabulary
            )
            for pos in range(length)
        ]
        items.append(item)
        for swap_rate, n_edits in product([0, 0.2, 1], range(3)):
            swaps = {
                old: new
                for values in SLOT_VALUES.values()
                for old, new in zip(values, rng.sample(values, len(values)))
            }
            variant = [
                swaps.get(word, word) if rng.random() < swap_rate else word
                for word in item
            ]
            for _ in range(n_edits):
                pos = rng.randrange(len(variant))
                n_inserted = rng.randint(variant[pos] not in SLOT_KIND_BY_VALUE, 2)
                variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocabulary, k=n_inserted
                )
            texts.append([*rng.choices(vocabulary, k=rng.randrange(4)), *variant])
    expected = {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if reference_is_contaminated(item, text)
    }
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df, benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    assert len(texts) / 3 < len(expected) < 2 * len(texts) / 3
    assert set(collect_rows(leaks_df, "doc_id", "item_id")) == expected


def test_finds_leaks_when_benchmark_exceeds_broadcast_limit(spark):
    docs_df = documents(spark, {1: f"two words {QUESTION}", 2: generate_text(50, 2)})
    leaks_df = find_leaks(docs_df, benchmark(spark), max_broadcast_windows=0)
    assert collect_rows(
        leaks_df, "doc_id", "item_id", "first_token", "matched_tokens"
    ) == [(1, 1, 2, 31)]


def test_rows_with_null_or_duplicate_ids_are_flagged_by_text(spark):
    rows = [
        (None, QUESTION),
        (None, "fine"),
        (1, QUESTION),
        (1, QUESTION),
        (1, "fine"),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    flags = collect_rows(
        flag_contamination(docs_df, benchmark(spark)), "doc_id", "n_leaks"
    )
    assert to_multiset(flags) == to_multiset(
        (doc_id, int(text == QUESTION)) for doc_id, text in rows
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(collect_rows(clean_df, "doc_id", "text")) == to_multiset(
        r for r in rows if r[1] != QUESTION
    )


def test_empty_tables(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result_df = flag_contamination(
        documents(spark, {1: QUESTION}), benchmark(spark, [])
    )
    assert collect_rows(result_df) == [(1, *UNCONTAMINATED_RESULT)]


def test_contamination_query_is_consistent_with_substring_search(spark, medium_dir):
    def normalize(text):
        return "".join(filter(str.isalpha, text.lower()))

    docs_df, items_df = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "benchmark")
    )
    item_texts = [normalize(text) for (text,) in collect_rows(items_df, "text")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in collect_rows(docs_df, "doc_id", "text")
    }
    exact_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in item_texts)
    }
    result_df = queries.benchmark_contamination(spark, medium_dir).where("contaminated")
    flagged_ids = set(collect_by_key(result_df, "doc_id", "item_id"))
    assert exact_ids and exact_ids <= flagged_ids
    ngrams = [
        item[pos : pos + 25] for item in item_texts for pos in range(len(item) - 24)
    ]
    assert all(
        any(ngram in texts[doc_id] for ngram in ngrams)
        for doc_id in flagged_ids - exact_ids
    )
