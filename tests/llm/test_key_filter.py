"""Tests that the Bloom filter has no false negatives, even when saturated."""

import numpy as np

from starmart.llm.key_filter import BloomFilter

HELD = np.arange(-5_000, 5_000)
OTHERS = np.arange(5_000, 105_000)


def test_no_false_negatives_and_low_false_positive_rate(spark):
    bloom_filter = BloomFilter.of(spark.range(-5_000, 5_000), "id")
    assert bloom_filter.may_hold(HELD).all()
    assert bloom_filter.may_hold(OTHERS).mean() < 0.02


def test_saturated_filter_respects_size_limit_without_false_negatives(spark):
    bloom_filter = BloomFilter.of(spark.range(-5_000, 5_000), "id", most_words=300)
    assert len(bloom_filter.words) == 300 and bloom_filter.may_hold(HELD).all()


def test_empty_filter_rejects_all_keys(spark):
    bloom_filter = BloomFilter.of(spark.range(0), "id")
    assert bloom_filter.is_empty() and not bloom_filter.may_hold(OTHERS).any()
