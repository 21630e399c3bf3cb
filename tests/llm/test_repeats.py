import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mutate_text,
    create_corpus_from_texts,
    generate_text,
)
from tests.support import fail_first_task_attempt
from trailhouse.llm.repeats import find_repeats, remove_repeats


def remove_repeats_brute_force(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def generate_overlapping_texts() -> list[str]:
    """Generate texts with a shared line, a three-word vocabulary or periodic content, plus chained near-duplicates."""
    rng = random.Random(0)
    shared_line = generate_text("line", 14)
    texts = [
        f"{generate_text(seed, 9, 2)} {shared_line} {generate_text(-seed, 9, 2)}"
        for seed in range(60)
    ]
    texts += [generate_text(seed, 200, 3) for seed in range(60)] + [
        "a " * 70,
        "a b c " * 30,
        "a " * 20,
    ]
    for seed in range(60):
        texts.append(mutate_text(rng.choice(texts), seed, 1))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("window", "anchor", "slice_seeds"),
    [(20, 8, 1000), (20, 8, 4), (9, 2, 50), (6, 6, 3)],
)
def test_find_repeats_matches_brute_force(
    spark, tiny_batches, window, anchor, slice_seeds
):
    texts = generate_overlapping_texts()
    rows = sorted(
        find_repeats(
            create_corpus_from_texts(spark, texts), window, anchor, slice_seeds
        ).collect()
    )
    deduplicated = [
        [
            word
            for pos, word in enumerate(text.split())
            if not any(start <= pos < end for start, end in repeats)
        ]
        for _, text, repeats in rows
    ]
    assert deduplicated == remove_repeats_brute_force(texts, window)
    assert all(
        span.end < next_span.start
        for row in rows
        for span, next_span in zip(row.repeats, row.repeats[1:])
    )


def test_removes_only_later_twenty_word_repeats_and_preserves_whitespace(spark):
    passage = generate_text("passage", 20)
    short_passage = generate_text("short", 19)
    respaced = passage.replace(" ", "\t ")
    texts = [
        f"{passage} é {short_passage}",
        f"Intro:\n\n{respaced}\nend {short_passage}",
        f"{short_passage} x",
    ]
    rows = sorted(
        remove_repeats(
            fail_first_task_attempt(create_corpus_from_texts(spark, texts))
        ).collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        f"Intro:\n\n\nend {short_passage}",
        texts[2],
    ]
    assert [(row.n_words, row.n_removed) for row in rows] == [
        (40, 0),
        (40, 20),
        (20, 0),
    ]
    assert [row.repeats for row in rows] == [[], [(1, 21)], []]


def test_preserves_edge_case_rows_and_does_not_self_match_duplicate_rows(
    odd_docs, no_docs
):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.key for row in rows} == {"own key"}
    assert [(row.doc_id, row.n_removed) for row in rows if row.n_removed] == [(6, 40)]
    assert [(row.text, row.n_words) for row in rows if row.doc_id == 1] == [("", 0)]
    assert remove_repeats(no_docs).collect() == []
