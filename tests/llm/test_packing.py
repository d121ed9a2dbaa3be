from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carimbo.llm.packing import assemble_sequences, first_fit_decreasing, pack_documents
from carimbo.llm.queries import WORD_TOKENIZER
from carimbo.llm.token_ids import ID_TYPE, TextEncoder, WordEncoder
from carimbo.llm.vocabulary import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support.compare import assert_rows, collect_rows

WORD_PARTS = [*"aZéÉßÿÞ., \n'sİ\u0301", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def by_word(library):
    return WordEncoder(library)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.load(tokenizer_path(WORD_TOKENIZER))


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(1, 3000)]
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = TextEncoder.load(tokenizer_path(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@settings(deadline=None, max_examples=500)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x17F))
    | st.lists(st.sampled_from(WORD_PARTS)).map("".join)
)
def test_word_encoder_matches_reference_tokenizer_on_any_text(by_word, library, text):
    assert (
        by_word.encode(pa.array([text]))[0].tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_every_token_is_packed_once_and_sequences_have_no_gaps(spark, encoder, library):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        *(prose(seed, 5 + seed % 150) for seed in range(600)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts), "group", "draw", "ids", "key")
    chunks = collect_rows(
        pack_documents(docs_df, encoder, 2, 512, group_bytes=250_000).orderBy("start")
    )
    ids_by_doc = defaultdict(list)
    sequence_positions = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk["start"] == len(ids_by_doc[chunk["doc_id"]])
            and len(chunk["ids"]) == 4 * chunk["length"]
        )
        ids_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], ID_TYPE).tolist()
        sequence_positions[chunk["sequence_id"]] += range(
            chunk["offset"], chunk["offset"] + chunk["length"]
        )
    assert ids_by_doc == {
        doc_id: [*library.encode(text or "").ids, 2]
        for doc_id, text in enumerate(texts)
    }
    assert all(
        chunk["doc_tokens"] == len(ids_by_doc[chunk["doc_id"]]) for chunk in chunks
    )
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 512
        for positions in sequence_positions.values()
    )
    assert len({sequence_id >> 32 for sequence_id in sequence_positions}) > 2
    assert sum(map(len, sequence_positions.values())) > 0.98 * 512 * len(
        sequence_positions
    )
    assert_rows(
        pack_documents(docs_df.repartition(5), encoder, 2, 512, group_bytes=250_000),
        chunks,
    )


def test_packs_duplicate_rows_and_null_keys(spark, encoder):
    chunks_df = pack_documents(
        make_documents_df(spark, [(1, "the"), (1, "the"), (None, None)]), encoder, 2, 4
    )
    placements_df = chunks_df.select("doc_id", "length", "sequence_id", "offset")
    assert_rows(placements_df, [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 1, 0)])


def test_duplicate_rows_do_not_skew_group_sizes(spark, encoder):
    chunks_df = pack_documents(
        make_documents_df(spark, [(1, "the")] * 1_000), encoder, 2, group_bytes=60_000
    )
    group_sizes = [
        row["count"]
        for row in chunks_df.selectExpr("sequence_id >> 32 AS group")
        .groupBy("group")
        .count()
        .collect()
    ]
    assert sum(group_sizes) == 1_000 and max(group_sizes) < 200


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, encoder):
    power_of_two_df = pack_documents(
        make_documents_df(spark, enumerate(["a a a a a a", "a a a", ""])), encoder, 2, 9
    )
    needs_padding_df = pack_documents(
        make_documents_df(spark, [(0, "a a")]), encoder, 2, 9
    )
    actual = [
        (row.lengths, np.frombuffer(row.ids, ID_TYPE).tolist())
        for chunks_df in (power_of_two_df, needs_padding_df)
        for row in assemble_sequences(chunks_df, 9, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    ]
    assert actual == [
        ([7, 1], [320] * 6 + [2, 2]),
        ([4], [320] * 3 + [2]),
        ([3], [320, 320, 2] + [7] * 6),
    ]


def test_empty_table(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder, 2).collect() == []
