from collections import Counter

import pytest

from loadshape.llm import frames


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("sieve_bits", [16, 4096, 1 << 28])
def test_bloom_filter_join_matches_regular_join(
    spark, monkeypatch, uncoalesced, how, sieve_bits
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "MAX_SIEVE_BITS", sieve_bits)
    skewed_key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 != 1 THEN id END AS key"
    )
    left_df = spark.range(6000).selectExpr(
        skewed_key_expr, "id AS row", "'mine' AS page", "'mine' AS may_match"
    )
    right_df = spark.range(2000).selectExpr(
        "nullif(7 * (id % 1900), 0) AS key", "id AS value"
    )
    actual_df = frames.size_aware_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = frames._with_bloom_flag(
        spark.range(200_000), spark.range(10_000), ["id"], 320_000
    )
    assert flagged_df.filter("row.id < 10000 AND NOT may_match").isEmpty()
    assert flagged_df.filter("row.id >= 10000 AND may_match").count() < 0.04 * 190_000
