"""Document sketches that retain every shingle hash below a fixed fraction of the hash range.

The sketch (Broder 1997; FracMinHash, Irber et al. 2022) grows with the text. A shingle is sampled in every text
or in none, so sketches merge by union and estimate containment even for texts of very different sizes. All sketch
expressions use only built-in Spark functions and leave rows and other columns unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    base64,
    coalesce,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_like,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from wearcast.llm.columns import unique_column_name

_WORD_PATTERN = r"\S+"


def sketch(
    text: Column | str,
    scale: int = 4,
    shingle_words: int | None = None,
    shingle_bytes: int = 12,
) -> Column:
    """Return the sorted, distinct 63-bit shingle hashes of ``text`` in the lowest ``1 / scale`` of the hash range.

    The full text is lowercased, split on whitespace and rejoined with spaces. A shingle starts at every UTF-8 byte,
    so that short or repetitive texts have enough shingles to sample. Set ``shingle_words`` to use word shingles
    instead, which suits only long texts. A text shorter than a shingle is a single shingle. Null or blank text gives
    an empty sketch, and so may text with very few distinct shingles. Identical texts have identical sketches.
    """

    def hash_word_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return transform(
            starts,
            lambda start: _hash(*(get(words, start + n) for n in range(shingle_words))),
        )

    def hash_byte_shingles(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data) - shingle_bytes + 1, lit(1)))
        return transform(
            starts, lambda start: _hash(substring(data, start, shingle_bytes))
        )

    if shingle_words is None:
        # Slicing binary takes constant time, whereas a string is scanned from the start for every slice.
        hashes = _let(
            array_join(_split_words(text), " ").cast("binary"), hash_byte_shingles
        )
    else:
        hashes = _let(_split_words(text), hash_word_shingles)
    sampled_hashes = sort_array(array_distinct(downsample(hashes, scale)))
    return when(regexp_like(text, lit(_WORD_PATTERN)), sampled_hashes).otherwise(
        array().cast("array<long>")
    )


def downsample(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``. Sketches are only comparable at the same scale."""
    return F.filter(hashes, lambda value: value <= 2**63 // scale - 1)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return sort_array(array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query``'s shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(
    left: Column | str, right: Column | str, texts: Sequence[Column | str] | None = None
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles.

    If both sketches are empty, fall back to comparing the pair of ``texts``: 1 if they have the same words in the
    same order, else 0. Without ``texts``, two empty sketches give null.
    """
    intersection_size = size(array_intersect(left, right))
    estimate = try_divide(
        intersection_size, size(left) + size(right) - intersection_size
    )
    if texts is None:
        return estimate
    left_text, right_text = texts
    return coalesce(
        estimate, (_split_words(left_text) == _split_words(right_text)).cast("double")
    )


def serialize_sketch(hashes: Column | str, compact: bool = False) -> Column:
    """Serialize a sketch as 16 lowercase hex digits per hash or, if ``compact``, about 9 characters per hash.

    The compact format is a lossless delta encoding: the Base64 of one number whose hex digits are a leading 1, the
    width minus one, and each delta padded to that width. An empty sketch is an empty string in both formats.
    """
    if not compact:
        return lower(_to_hex(hashes, lit(16)))

    def encode_deltas(deltas: Column) -> Column:
        max_width = length(F.hex(array_max(deltas)))
        return _let(
            max_width, lambda width: concat(F.hex(width + 15), _to_hex(deltas, width))
        )

    def encode_hashes(values: Column) -> Column:
        deltas = transform(
            values,
            lambda value, index: value - coalesce(get(values, index - 1), lit(0)),
        )
        # Strip the line breaks that Spark inserts into Base64 output.
        encoded = replace(base64(unhex(_let(deltas, encode_deltas))), lit("\r\n"))
        return when(size(values) == 0, "").otherwise(encoded)

    return _let(hashes, encode_hashes)


def merge_groups(
    sketches: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
) -> DataFrame:
    """Merge each group's sketches, returning one row per hash in ``sketch_col`` to support groups of any size."""
    hash_col = unique_column_name(sketches, "hash")
    return (
        sketches.select(*keys, explode(sketch_col).alias(hash_col))
        .distinct()
        .withColumnRenamed(hash_col, sketch_col)
    )


def _split_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(lower(text), lit("")), lit(_WORD_PATTERN), 0)


def _to_hex(values: Column | str, width: Column) -> Column:
    return array_join(
        transform(values, lambda value: lpad(F.hex(value), width, lit("0"))), ""
    )


def _hash(*cols: Column) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 1)


def _let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return get(transform(array(value), body), 0)
