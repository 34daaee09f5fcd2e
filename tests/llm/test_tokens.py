import os
import random

import numpy as np
import pytest

from gridcast.llm import byte_bpe, token_counts
from tests.llm.texts import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, *(prose(i, 60) for i in range(5)), prose(9, 60) + "\n\n  " + prose(10, 5)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokens(folder):
    return byte_bpe.load_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tiktoken_encoding(tokens):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_counts_equal_the_sentencepiece_library(spark, folder):
    from sentencepiece import SentencePieceProcessor

    model = f"{folder}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    rows = token_counts.count_tokens(documents(spark, TEXTS), token_counts.load_pieces(model)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)
    }


def test_merging_prefers_low_ranks_then_the_left():
    assert token_counts.merged_length("aaa", {"a": 9, "aa": 1}) == 2
    assert token_counts.merged_length("abc", {"a": 9, "b": 9, "c": 9, "ab": 2, "bc": 1, "abc": 3}) == 1
    assert token_counts.merged_length("é", {}) == 2  # an unknown character is its bytes


def test_ids_equal_the_tiktoken_library_and_decode_to_the_text(spark, tokens, tiktoken_encoding):
    docs = documents(spark, TEXTS)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, tokens), tokens).collect()
    assert sorted(rows) == sorted(byte_bpe.encode_and_decode(docs, tokens).collect()) and len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == tiktoken_encoding.encode_ordinary(text)
        assert row["decoded"] == text.encode()


def test_long_pieces_merge_like_short_ones(tokens, tiktoken_encoding):
    bpe, rng = byte_bpe.ByteBpe(tokens), random.Random(3)
    texts = ["a" * 5001, "=-" * 3000, *("".join(rng.choices("aeinst", k=n)) for n in (900, 1100, 4000))]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tiktoken_encoding.encode_ordinary(text)


def test_empty_tables_and_rows_without_id(spark, folder, tokens):
    none = documents(spark, [])
    pieces = token_counts.load_pieces(f"{folder}/piece_bpe_32k.model")
    assert token_counts.count_tokens(none, pieces).collect() == []
    assert byte_bpe.encode_texts(none, tokens).collect() == []
    twice = documents(spark, ["a b", "a b", "c"], [None, None, 3])
    assert sorted(r["n_tokens"] for r in token_counts.count_tokens(twice, pieces).collect()) == [1, 2, 2]
