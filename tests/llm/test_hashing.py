import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landtally.llm.frames import BloomFilter, slice_batches
from landtally.llm.hashing import HashIndex, distinct_per_list, mix64
from landtally.llm.words import ALNUM_WORD_PATTERN, WHITESPACE_WORD_PATTERN, split_words
from tests.llm.corpus import plain_words, spaced_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbB1 \t\n.é😀\x00", max_size=60)))
def test_word_hashes_match_iff_words_are_equal(texts):
    for pattern, reference_split in (
        (WHITESPACE_WORD_PATTERN, spaced_words),
        (ALNUM_WORD_PATTERN, plain_words),
    ):
        words = split_words(pa.array(["skipped", *texts], pa.string())[1:], pattern)
        expected = [word for text in texts for word in reference_split(text)]
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        assert (
            len(set(expected))
            == len(set(words.hashes))
            == len(set(zip(expected, words.hashes)))
        )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 5))))
def test_distinct_per_list(lists):
    values, counts = distinct_per_list(
        np.array(sum(lists, []), int), np.array([len(items) for items in lists], int)
    )
    assert values.tolist() == [value for items in lists for value in sorted(set(items))]
    assert counts.tolist() == [len(set(items)) for items in lists]


def test_hash_index_finds_only_indexed_keys():
    keys = np.sort(mix64(np.arange(100_000)))
    index = HashIndex(keys[::2])
    assert (index.find(keys[::2]) == np.arange(50_000)).all()
    assert (index.find(np.append(keys[1::2], np.uint64(2**64 - 1))) == -1).all()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(20_000))
    hits = BloomFilter(
        spark.createDataFrame(pa.table({"hash": hashes[:5000].view(np.int64)}))
    ).may_hold(hashes)
    assert hits[:5000].all() and hits[5000:].mean() < 0.01


def test_slice_batches_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["a" * 7, None, "", "b" * 100, "c", "d"]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], size=10))
    assert len(slices) > 1 and pa.concat_batches(slices) == batch
