import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts, generate_text
from tests.support import create_df, get_physical_plan
from trailhouse.llm.decontamination import decontaminate, find_contamination
from trailhouse.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def find_hits_brute_force(
    text: str, items: list[str], ngram_size: int
) -> tuple[int, list[str]]:
    words = text.split()
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return len(hit_positions), sorted(matched_item_ids)


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_suffix_automaton_finds_longest_match_at_each_token(items, text):
    automaton = SuffixAutomaton([item.encode() for item in items])
    lengths = {end: length for end, length, _ in automaton.walk(text.encode())}
    for end in range(1, len(text) + 1):
        match_lengths = [
            end - start
            for start in range(end)
            if any(text[start:end] in item for item in items)
        ]
        assert lengths.get(end, 0) == max(match_lengths, default=0)
    assert len(automaton.links) <= 1 + 2 * sum(map(len, items))


@pytest.mark.parametrize("part_bytes", [10**6, 250])
def test_contamination_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    rng = random.Random(0)
    items = [generate_text(f"item {i}", rng.randint(3, 12), 4) for i in range(25)]
    texts = [generate_text(i, rng.randrange(60), 5) for i in range(200)]
    result_df = find_contamination(
        create_corpus_from_texts(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
        6,
        part_bytes=part_bytes,
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (part_bytes == 250)
    rows = sorted(result_df.collect())
    assert [(row.n_hit, row["items"]) for row in rows] == [
        find_hits_brute_force(text, items, 6) for text in texts
    ]


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    item_words = generate_text("item", 30).split()
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    excerpt = ", ".join(item_words[5:18]).upper()
    texts = [
        f"{generate_text(0, 247)} {excerpt}",
        f"{generate_text(1, 248)} ({excerpt}).",
        " ".join(item_words[:12]),
        None,
        " ".join(item_words),
    ]
    docs = create_corpus_from_texts(spark, texts)
    assert sorted(decontaminate(docs, benchmark_df).collect()) == [
        (1, f"{generate_text(1, 248)} ()."),
        (2, texts[2]),
        (3, None),
    ]
    assert [
        row.longest_match
        for row in sorted(find_contamination(docs, benchmark_df).collect())
    ] == [13, 13, 0, 0, 30]


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs, no_docs):
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, None),
            (2, "?!"),
            (10, "One."),
            (10, "One."),
            (9, "one"),
            (None, "漢字 😀"),
        ],
    )
    rows = find_contamination(odd_docs, benchmark_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id: row["items"] for row in rows if row.contaminated} == {
        4: ["10", "9"],
        -(2**63): [],
    }
    decontaminated_df = decontaminate(odd_docs, benchmark_df)
    assert decontaminated_df.columns == odd_docs.columns and [
        row.hits for row in decontaminated_df.collect()
    ] == ["own hits"] * (len(rows) - 2)
    assert decontaminate(odd_docs, benchmark_df.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert decontaminate(no_docs, benchmark_df).collect() == []
