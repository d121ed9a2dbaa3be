import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carimbo.llm.token_counts import BpeTokenCounter, count_merges, with_token_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def counter(vocabulary):
    return BpeTokenCounter(vocabulary)


def test_counts_match_sentencepiece_on_edge_case_long_and_duplicate_rows(
    spark, vocabulary
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a▁b ▁", prose(1, 200_000)]),
        (3, "one"),
        (None, "no key"),
    ]
    counts_df = with_token_counts(
        make_documents_df(spark, rows, "n_tokens"), vocabulary
    )
    assert_rows(
        counts_df.drop("text"),
        [
            (doc_id, len(vocabulary.processor.encode(text or "")))
            for doc_id, text in rows
        ],
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \r\n.,-=aeinst▁é"), min_size=1, max_size=4))
def test_counts_match_sentencepiece_on_any_text(vocabulary, counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(vocabulary.processor.encode(text)) for text in texts
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 0, "cd": 1}) == 2
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2


def test_rejects_model_without_byte_fallback(toy_vocabulary):
    with pytest.raises(ValueError, match="byte fallback"):
        BpeTokenCounter(toy_vocabulary).count(pa.array(["ab"]))


def test_empty_table(spark, vocabulary):
    assert with_token_counts(make_documents_df(spark, []), vocabulary).collect() == []
