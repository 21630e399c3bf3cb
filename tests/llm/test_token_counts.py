from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_from_texts,
    get_tokenizer_path,
)
from tests.support import get_physical_plan
from trailhouse.llm.token_counts import UnigramCounter, count_tokens


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in special_tokens), *scores.items()], 0, byte_fallback
    )


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.text("ab é漢", max_size=30),
    st.booleans(),
)
def test_counts_match_unigram_tokenizer_with_frequent_ties(scores, text, byte_fallback):
    assert UnigramCounter(scores, byte_fallback).count(text) == len(
        build_reference_model(scores, byte_fallback).tokenize(text)
    )


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_counts_match_tokenizer_for_full_documents_and_edge_case_rows(
    spark, sample, odd_docs, no_docs
):
    path = get_tokenizer_path("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    model = build_reference_model(
        {
            processor.id_to_piece(n): processor.get_score(n)
            for n in range(259, len(processor))
        },
        True,
    )
    whitespace_df = create_corpus_from_texts(
        spark, [" a", "a ", "a" + " " * 37 + "b", "▁x ▁", "\n\n"]
    )
    docs_df = (
        spark.read.parquet(str(sample / "documents.parquet"))
        .select("doc_id", "text")
        .union(whitespace_df)
    )

    counts_df = count_tokens(
        odd_docs.unionByName(docs_df, allowMissingColumns=True), path
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    rows = counts_df.select("text", "n_tokens").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + docs_df.count()
    assert [row.n_tokens for row in rows] == [
        len(model.tokenize(processor.normalize(row.text or ""))) for row in rows
    ]
    assert count_tokens(no_docs, path).collect() == []
