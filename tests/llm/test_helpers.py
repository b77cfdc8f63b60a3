"""Tests for the shared array utilities, shuffle record packing and connected components."""

import itertools
import operator
import random

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tamis.llm.arrays import sliding_reduce, window_hashes
from tamis.llm.components import connected_components
from tamis.llm.corpus import deduplicate_by_key
from tamis.llm.expressions import prefix_scan
from tamis.llm.packing import build_records, pack_records, unpack_records
from tamis.llm.suffix_sorting import iter_prefix_doubling_orders
from tamis.llm.texts import (
    count_words,
    to_text_buffer,
    dictionary_encode_words,
    hash_words,
    split_words,
)
from tamis.sources.tables import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, find_connected_components, corpus, words
from tests.support import (
    NO_PARTITION_COALESCING,
    assert_rows_equal,
    evaluate_expression,
    settings,
)

THOROUGH_HYPOTHESIS_SETTINGS = hypothesis.settings(
    deadline=None, derandomize=True, database=None
)


@THOROUGH_HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.lists(st.none() | st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=50), min_size=1)
)
def test_split_words_matches_regex_tokenizer(texts):
    actual = split_words(
        to_text_buffer(pa.array(["left out", *texts], pa.string())[1:])
    )
    expected = [word.encode() for text in texts for word in words(text)]
    assert dictionary_encode_words(actual).to_pylist() == expected
    assert np.diff(actual.bounds).tolist() == [len(words(text)) for text in texts]
    hashes = hash_words(actual).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_word_and_window_hashes_depend_on_every_position():
    variants = [
        "a" * i + "b" + "a" * (size - i) for size in range(70) for i in range(size + 1)
    ]
    assert len(set(hash_words(split_words(to_text_buffer(pa.array(variants)))))) == len(
        variants
    )
    windows = np.array(list(itertools.product(range(3), repeat=7)), np.uint8)
    assert len(set(window_hashes(windows.ravel(), 7)[::7])) == len(windows)


@THOROUGH_HYPOTHESIS_SETTINGS
@hypothesis.given(st.lists(st.integers(0, 99), max_size=40), st.integers(1, 45))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_reduce(np.array(values, int), width, np.minimum).tolist() == expected


@THOROUGH_HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.lists(st.sampled_from([0, 1, 2, 1 << 62]), min_size=1, max_size=16)
)
def test_prefix_doubling_sorts_cyclic_suffixes(symbols):
    order = next(
        s.order for s in iter_prefix_doubling_orders(np.array(symbols)) if s.depth == 16
    )
    rotations = [symbols[i:] + symbols[:i] for i in order]
    assert rotations == sorted(rotations) and sorted(order) == list(range(len(symbols)))


def test_packed_records_round_trip_by_bucket():
    dtype = np.dtype([("key", "<i8"), ("flag", "?")])
    records = build_records(
        dtype, key=np.arange(-500, 500), flag=np.arange(1000) % 3 == 0
    )
    packed = pack_records(records, records["key"] % 300)
    assert packed["bucket"].to_pylist() == list(range(300))
    assert (
        unpack_records(packed[7:8], dtype).tolist()
        == records[records["key"] % 300 == 7].tolist()
    )
    assert (
        len(unpack_records(pack_records(records[:0], records["key"][:0]), dtype)) == 0
    )


def test_count_words_handles_edge_case_texts(spark):
    assert evaluate_expression(spark, count_words("x"), EDGE_CASE_TEXTS) == [
        len(words(t)) for t in EDGE_CASE_TEXTS
    ]


def test_prefix_scan_computes_cumulative_sums(spark):
    arrays = [list(range(1, size)) for size in range(1, 19)]
    actual = evaluate_expression(
        spark, prefix_scan(col("x"), operator.add), [*arrays, None], "array<int>"
    )
    assert actual == [*(list(itertools.accumulate(values)) for values in arrays), None]


def test_deduplicate_by_key_keeps_max_row(spark):
    df = corpus(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (None, "c")]
    )
    assert_rows_equal(
        deduplicate_by_key(df, "doc_id", "text"),
        [(1, "b"), (2, None), (None, "c"), (None, "c")],
    )


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *itertools.pairwise(chain),
        *((5000, n) for n in range(1000, 1500)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(330)
    ]
    with settings(spark, NO_PARTITION_COALESCING):
        actual = connected_components(
            create_literal_df(spark, edges, "a long, b long").repartition(8)
        )
    expected = find_connected_components(itertools.chain(*edges), edges)
    assert_rows_equal(
        actual.rows, [(node, root) for node, root in expected.items() if node != root]
    )
