"""Tests for the token store: exact round trips against the tokenizer, and lookup by key."""

import itertools
import zlib
from collections import Counter
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tamis.llm import perfect_hash, queries, tokenizing
from tamis.llm.token_store import TokenStore, write_token_store
from tamis.sources.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_sample_texts,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, settings

TEXT_FRAGMENTS = [
    *"ab Z1\n\t\r.,'!é€😀\0\x1c\x85\xa0 　",
    " ",
    "\n",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.Encoder(Path(get_tokenizer_path()).read_text())


def _ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _encode_texts(encoder, texts: list) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@hypothesis.settings(max_examples=400, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert _encode_texts(encoder, texts) == [_ids(tokenizer, text) for text in texts]


def test_encodes_all_short_whitespace_and_letter_combinations(
    tokenizer, encoder, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 0)
    texts = ["".join(chars) for chars in itertools.product("s \n\xa0.'", repeat=5)]
    assert _encode_texts(encoder, texts) == [_ids(tokenizer, text) for text in texts]


def test_encodes_every_latin_character_inside_word(tokenizer, encoder):
    texts = [f"{char} a{char}b {char}{char}" for char in map(chr, range(0x180))]
    assert _encode_texts(encoder, texts) == [_ids(tokenizer, text) for text in texts]


def test_encodes_added_token_inside_word():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = ["an unquoxable word"]
    reference_tokenizer.add_tokens(["quox"])
    assert _encode_texts(tokenizing.Encoder(reference_tokenizer.to_str()), texts) == [
        _ids(reference_tokenizer, *texts)
    ]


def test_encodes_special_tokens_as_text_with_other_tokenizers():
    texts = ["Two  words.\n<|endoftext|>", None]
    for filename in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
        reference_tokenizer.encode_special_tokens = True
        actual = _encode_texts(
            tokenizing.Encoder(reference_tokenizer.to_str(), special_as_text=True),
            texts,
        )
        assert actual == [_ids(reference_tokenizer, text) for text in texts]


@pytest.mark.parametrize("n_keys", [1, 2, 17, 300, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.column_stack([np.arange(n_keys) // 3 - 5, np.arange(n_keys) % 3])
    table, seed = perfect_hash.build_table(keys)
    hash_values = np.bitwise_xor.reduce(
        table[perfect_hash.compute_cell_indices(keys, len(table), seed)], axis=1
    )
    assert (
        hash_values.tolist() == list(range(n_keys)) and len(table) <= 1.25 * n_keys + 24
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.build_table(np.array([[1], [1]]))


def test_token_store_query_matches_tokenizer_output(spark, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts("sf0.01").items()):
        token_ids = np.array([*_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows_equal(queries.token_store(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize(("end_id", "kind"), [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_are_stored_in_order_and_retrieved_by_key(
    spark, tokenizer, tmp_path, end_id, kind
):
    texts_by_key = {
        (None, 0): "no id",
        (None, 1): "none",
        (-(2**63), 0): "long " * 1_200_000,
    }
    texts_by_key |= {(doc_id, 0): text for doc_id, text in enumerate(EDGE_CASE_TEXTS)}
    texts_by_key |= {(9, 0): "again", (9, 1): "again", (9, 2): "other"}
    expected_ids = {
        key: [*_ids(tokenizer, text), end_id] for key, text in texts_by_key.items()
    }
    documents = corpus(
        spark, [(doc_id, text) for (doc_id, _), text in reversed(texts_by_key.items())]
    )
    store_dir = tmp_path / "a store"
    write_token_store(
        with_conflicting_columns(documents),
        str(store_dir),
        get_tokenizer_path(),
        end_id,
    )

    payload = b"".join(
        shard.read_bytes() for shard in sorted(store_dir.glob("payload/*"))
    )
    assert np.frombuffer(payload, kind).tolist() == list(
        itertools.chain(*expected_ids.values())
    )
    (store_dir / "payload" / "0000000_left_by_a_lost_task.bin").write_bytes(b"junk")
    store = TokenStore(spark, str(store_dir))
    assert {key: store.get(*key).tolist() for key in expected_ids} == expected_ids
    fetched = store.fetch(store.keys()).collect()
    assert {
        (r.doc_id, r.copy): np.frombuffer(r.ids, "<u4").tolist() for r in fetched
    } == expected_ids

    assert store.get(9, 3) is None and all(
        store.get(doc_id) is None for doc_id in range(10, 300)
    )
    keys_df = create_literal_df(
        spark, [(3,), (3,), *((doc_id,) for doc_id in range(10, 300))], "doc_id long"
    )
    assert_rows_equal(
        store.fetch(keys_df).select("doc_id", "n_tokens"), [(3, 2), (3, 2)]
    )


def test_skewed_doc_ids_are_spread_across_shards(spark, tokenizer, tmp_path):
    rows = [
        row
        for i in range(900)
        for row in [(None, f"text {i}"), (450, "the same"), (i, "a b")]
    ]
    documents = corpus(spark, rows).repartition(24)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        store = write_token_store(
            documents,
            f"{tmp_path}/store",
            get_tokenizer_path(),
            0,
            text_bytes_per_shard=1000,
        )
    shard_sizes = [shard.stat().st_size for shard in tmp_path.glob("store/payload/*")]
    assert max(shard_sizes) < sum(shard_sizes) / 6

    n_copies = Counter(doc_id for doc_id, _ in rows)
    sorted_doc_ids = [None, *range(900)]
    fetched = sorted(store.fetch(store.keys()).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, copy) for doc_id in sorted_doc_ids for copy in range(n_copies[doc_id])
    ]
    assert [(row.doc_id, row.copy) for row in fetched] == expected
    texts = [
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()) for row in fetched
    ]
    assert Counter(zip((row.doc_id for row in fetched), texts)) == Counter(rows)


def test_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    store = write_token_store(
        corpus(spark, []), f"{tmp_path}/store", get_tokenizer_path(), 0
    )
    assert store.get(1) is None and store.fetch(store.keys()).isEmpty()
    assert store.description["n_tokens"] == 0
    with pytest.raises(FileExistsError):
        write_token_store(
            corpus(spark, []), f"{tmp_path}/store", get_tokenizer_path(), 0
        )
