"""Tests that scaled sketches merge exactly and estimate containment and Jaccard similarity of shingle sets."""

import pytest
from pyspark.sql.functions import lit, size

from tests.llm.corpus import (
    decode_compact_sketch,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from wearcast.llm.sketches import (
    downsample,
    containment,
    merge,
    merge_groups,
    jaccard_similarity,
    sketch,
    serialize_sketch,
)
from wearcast.session import create_small_dataframe

TEXT_COLUMNS = ("a_text", "b_text")


def shingles(text):
    words = text.lower().split()
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def create_sketch_pairs_df(spark, pairs, scale=8, shingle_words=5):
    texts_df = create_small_dataframe(spark, pairs, "a string, b string")
    sketch_columns = (sketch(name, scale, shingle_words) for name in texts_df.columns)
    return texts_df.select(*sketch_columns, "a", "b").toDF("a", "b", *TEXT_COLUMNS)


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (8, 0.08)])
def test_estimates_approximate_true_overlap_for_texts_of_different_lengths(
    spark, scale, tolerance
):
    short_text = generate_text("part", 1500)
    long_text = generate_text("rest", 40_000)
    pairs = [
        (short_text, f"{long_text} {short_text}"),
        (
            f"{short_text} {generate_text(1, 1500)}",
            f"{short_text.upper()}\n{generate_text(2, 500)}",
        ),
        (short_text, long_text),
    ]
    result = (
        create_sketch_pairs_df(spark, pairs, scale)
        .select(containment("a", "b"), jaccard_similarity("a", "b"))
        .collect()
    )
    for estimates, (a, b) in zip(
        result, ((shingles(a), shingles(b)) for a, b in pairs), strict=True
    ):
        assert tuple(estimates) == pytest.approx(
            (len(a & b) / len(a), len(a & b) / len(a | b)), abs=tolerance
        )


def test_merged_sketches_of_overlapping_halves_equal_full_text_sketch(spark):
    words = generate_text("whole", 2000).split()
    halves = [" ".join(words[:1004]), " ".join(words[1000:])]
    full_sketch = sketch(lit(" ".join(words)), 32, shingle_words=5)
    merged, expected = (
        create_sketch_pairs_df(spark, [halves])
        .select(downsample(merge("a", "b"), 32), full_sketch)
        .first()
    )
    assert merged == expected
    assert len(merged) == pytest.approx(2000 / 32, rel=0.4)
    group_df = create_documents_df(spark, [(1, half) for half in halves]).withColumn(
        "sketch", sketch("text", 32, shingle_words=5)
    )
    assert (
        sorted(row.sketch for row in merge_groups(group_df, ["doc_id"]).collect())
        == expected
    )


@pytest.mark.parametrize("shingle_words", [5, None])
def test_similarity_handles_blank_and_short_texts(spark, shingle_words):
    pairs = [
        (None, " \n"),
        ("", "two words"),
        ("Two\twords", "two words"),
        ("two words", "words two"),
    ]
    result_df = create_sketch_pairs_df(spark, pairs, 1, shingle_words).select(
        containment("a", "b"), jaccard_similarity("a", "b", TEXT_COLUMNS)
    )
    assert result_df.collect() == [(None, 1.0), (None, 0.0), (1.0, 1.0), (0.0, 0.0)]


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (4, 0.03)])
def test_byte_shingle_sketches_estimate_overlap_and_merge_exactly(
    spark, scale, tolerance
):
    full_text = generate_text("whole", 3000)
    pair = full_text[:9000].strip(), full_text[5000:].strip()
    a, b = (
        {data[n : n + 12] for n in range(len(data) - 11)}
        for data in map(str.encode, pair)
    )
    is_merge_exact = merge("a", "b") == sketch(lit(full_text), scale)
    result = (
        create_sketch_pairs_df(spark, [pair], scale, None)
        .select(containment("a", "b"), jaccard_similarity("a", "b"), is_merge_exact)
        .first()
    )
    assert result[:2] == pytest.approx(
        (len(a & b) / len(a), len(a & b) / len(a | b)), abs=tolerance
    )
    assert result[2]


def test_default_scale_distinguishes_short_and_repetitive_texts(spark):
    texts = [generate_text(n, 8 + n % 20) for n in range(200)] + [
        f"{generate_text(-n, 5)} " * 100 for n in range(1, 50)
    ]
    rows = [
        (text, text[: len(text) * 3 // 4], other)
        for text, other in zip(texts, texts[1:])
    ]
    df = create_small_dataframe(spark, rows, "text string, cut string, other string")
    df = df.select(*(sketch(name).alias(name) for name in df.columns))
    result = df.select(
        size("text"),
        jaccard_similarity("text", "cut"),
        jaccard_similarity("text", "other"),
    ).collect()
    sizes, truncated_similarities, unrelated_similarities = zip(*result)
    assert min(sizes) > 0
    assert min(truncated_similarities) > max(unrelated_similarities)


def test_jaccard_of_empty_sketches_falls_back_to_text_equality(spark):
    pairs = [
        ("one", "two"),
        ("one", None),
        ("one", "one"),
        ("One\n", "one"),
        (None, ""),
    ]
    df = create_sketch_pairs_df(spark, pairs, 2**40, None).filter(
        "size(a) + size(b) = 0"
    )
    result = df.select(
        jaccard_similarity("a", "b", TEXT_COLUMNS), jaccard_similarity("a", "b")
    ).collect()
    assert result == [(0.0, None), (0.0, None), (1.0, None), (1.0, None), (1.0, None)]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_equal_texts_have_equal_fingerprints(spark, rows):
    result = (
        create_documents_df(spark, rows)
        .select(
            "text", sketch("text").alias("hashes"), serialize_sketch(sketch("text"))
        )
        .collect()
    )
    assert len(result) == len(rows)
    assert len({(text, serialized) for text, _, serialized in result}) == len(
        {text for _, text in rows}
    )
    assert all(
        serialized == "".join(f"{value:016x}" for value in sorted(set(hashes)))
        for _, hashes, serialized in result
    )


def test_compact_serialization_round_trips_with_under_ten_characters_per_hash(spark):
    sketches_df = create_documents_df(
        spark, [*make_edge_case_rows(), (1, generate_text("long", 3000))]
    ).select(sketch("text").alias("hashes"))
    boundary_df = create_small_dataframe(
        spark, [([0],), ([0, 1],), ([5, 2**63 - 1],)], "hashes array<long>"
    )
    result = (
        sketches_df.union(boundary_df)
        .select("hashes", serialize_sketch("hashes", compact=True))
        .collect()
    )
    assert all(
        decode_compact_sketch(serialized) == hashes for hashes, serialized in result
    )
    assert sum(len(serialized) for _, serialized in result) < 10 * sum(
        len(hashes) for hashes, _ in result
    )
