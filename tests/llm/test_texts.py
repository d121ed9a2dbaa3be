import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from carimbo.llm.arrays import split_by_offsets, slice_by_size
from carimbo.llm.texts import BatchCache, split_words, sanitize_text, hash_windows
from tests.llm.corpus import reference_split_words


@given(
    st.lists(
        st.text("aBé \t\n\x0b\x0c\r\x1c\u00a0", max_size=12), min_size=2, max_size=6
    ),
    st.booleans(),
)
def test_words_are_split_on_ascii_whitespace_only(texts, lower):
    words = split_words(pa.array(texts)[1:], lower)
    actual = [
        words.distinct.take(codes).to_pylist()
        for codes in split_by_offsets(words.codes, words.offsets)
    ]
    assert actual == [reference_split_words(text, lower) for text in texts[1:]]


def test_windows_do_not_cross_row_boundaries():
    values = np.array([1, 2, 1, 2, 1, 2, 1, 2, 3, 1], np.uint64)
    offsets = np.array([0, 2, 2, 4, 9, 10])
    first, empty, second, long, last = split_by_offsets(
        *hash_windows(values, offsets, 3)
    )
    assert first == second and (len(empty), len(long), len(last)) == (0, 3, 1)
    assert len({*first, *long, *last}) == 5


def test_slices_cover_all_rows_and_end_after_oversized_row():
    assert list(slice_by_size(np.array([3, 3, 3, 50, 1, 1]), 6)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
        slice(5, 6),
    ]


def test_full_cache_evicts_entries_and_returns_correct_values():
    cache_misses = []
    cache = BatchCache(
        lambda keys: cache_misses.extend(keys) or map(len, keys),
        returns=pa.int64(),
        capacity=30,
    )
    assert [
        cache(pa.array(keys)).to_pylist()
        for keys in (["a", "bb"], ["bb", "ccc"], ["a"])
    ] == [[1, 2], [2, 3], [1]]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_invalid_utf8_bytes_are_replaced(spark):
    assert (
        spark.range(1).select(sanitize_text(expr("string(X'61FF62')"))).first()[0]
        == "a\ufffdb"
    )
