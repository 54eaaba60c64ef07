"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference."""

import hashlib
import os
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firsttry.llm import bpe, jobs
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_texts,
    load_sample_texts,
)

EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| 's 'LL ' aaaa a ! ... 123 ΟΔΟΣ İ ß ½".split(),
    *("e\u0301", "\u0301", "漢", "😀", "</w>", *" \n\x00\x1c\x85\xa0\u2003"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def expected_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(
    vocabulary, library, texts
):
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == expected_token_ids(library, texts)
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in token_ids.to_pylist()
    ]
    assert vocabulary.decode(token_ids).to_pylist() == expected_texts


def test_encode_matches_reference_for_all_latin_characters(vocabulary, library):
    texts = [
        f"{chr(code_point)} a{chr(code_point)}b !{chr(code_point) * 2}1"
        for code_point in range(0x250)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_token_ids(
        library, texts
    )


def test_forced_cuts_match_byte_pairs_absent_from_all_tokens(vocabulary, library):
    tokens = [
        x.removesuffix("</w>") for x in library.get_vocab() if not x.endswith("text|>")
    ]
    vocab_byte_pairs = {pair for token in tokens for pair in pairwise(token)}
    text = "".join(
        map("".join, product(string.ascii_lowercase + string.punctuation, repeat=2))
    )
    cuts = vocabulary.forced_cuts(np.frombuffer(text.encode(), np.uint8))
    assert (
        cuts.tolist() == [pair not in vocab_byte_pairs for pair in pairwise(text)]
        and 0 < cuts.mean() < 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, library):
    doc_ids, texts = zip(*make_edge_case_texts())
    rows = bpe.decode(
        bpe.encode(make_edge_case_documents(spark), vocabulary), vocabulary
    ).collect()
    assert [row[:2] for row in rows] == list(
        zip(doc_ids, expected_token_ids(library, texts))
    )
    assert all(
        row.text == library.decode(row.ids, skip_special_tokens=False) for row in rows
    )
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, {}), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_job_digests_match_reference(spark, small_tables, library):
    texts = load_sample_texts(small_tables)
    expected = []
    for doc_id, token_ids in zip(texts, expected_token_ids(library, texts.values())):
        outputs = " ".join(map(str, token_ids)), library.decode(
            token_ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(output.encode()).hexdigest() for output in outputs)
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(jobs.encode_and_decode(spark, small_tables).collect()) == sorted(
        expected
    )
