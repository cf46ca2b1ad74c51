"""License detection for every file across many repositories, using only built-in Spark functions.

License files and the license headers of other files are matched against templates by the cosine similarity of
sparse TF-IDF vectors of unigrams and bigrams. A file that declares no license inherits from the nearest ancestor
directory that contains a license file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from wearcast.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from wearcast.llm.runtime import materialize
from wearcast.operators.joins import salted_join
from wearcast.operators.ordering import top_n_per_group
from wearcast.sources.storage import get_checkpoint_dir

UNRECOGNISED_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# Lowercase keywords; every license statement contains at least one.
_KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|public domain|creative commons|permission|redistribut|warrant|free software"
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*\n"
_TITLE_PARAGRAPHS = 3
_NEAR_EXACT_SIMILARITY = 0.9
_SENTENCE_BREAK = r"\n|(?<=[a-z]{2}[.!?]) +"
# Matches from the first line containing a keyword through the last such line.
_KEYWORD_SPAN_PATTERN = (
    rf"(?dms)^[^\n]*?(?:{_KEYWORD_PATTERN})(?:.*(?:{_KEYWORD_PATTERN}))?[^\n]*"
)
# Uppercase, so it cannot occur in lowercased text.
_GAP_TOKEN = "GAP"
# Matches words, and numbers too short to be years.
_WORD_PATTERN = r"[a-z]+|(?<![0-9])[0-9]{1,2}(?:\.[0-9])?(?![0-9])"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
    id_col: str = "doc_id",
    repo_col: str = "repo",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect the license of each file.

    Returns one row per input row with ``doc_id``, ``repo``, ``path``, ``license``, ``similarity``, ``origin`` and
    ``license_path``. ``origin`` is ``license_file``, ``header``, ``inherited`` or ``none``.

    A header may appear anywhere in the text. A license file that matches no template propagates ``NOASSERTION``
    instead of its ancestor's license. If a file or directory has several licenses, the most similar is chosen, with
    ties broken by name. If neither the title nor the full text of a license file identifies a license, the first
    passage in the file with a near-exact match is used.

    Null or empty text declares no license. A row without a repository or a path is classified by its own text only,
    and neither inherits nor propagates a license. Null IDs and duplicate rows are preserved, and other columns are
    ignored.
    """
    spark = files.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark).new_folder("licenses")
    files = files.select(id_col, repo_col, path_col, lower(text_col)).toDF(
        "doc_id", "repo", "path", "text"
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        substring_index("path", "/", -1).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    scanned = files.select(
        "doc_id",
        "repo",
        "path",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        is_license_file.alias("is_license_file"),
        _extract_statements(col("text"), is_license_file).alias("statements"),
        when(is_license_file, array_distinct(_extract_passages(col("text"))))
        .otherwise(array())
        .alias("fallbacks"),
    )
    wording_hash = when(
        col("statements").isNotNull(), md5(to_json(struct("statements", "fallbacks")))
    )
    scanned = materialize(scanned, "scanned", checkpoint_dir).withColumn(
        "wording", wording_hash
    )

    matches = _find_best_matches(scanned, templates, min_similarity)
    file_licenses = salted_join(
        scanned.drop("statements", "fallbacks"), matches, ["wording"], "left"
    )
    declared_license = coalesce(
        "license", when(col("is_license_file"), UNRECOGNISED_LICENSE)
    )
    return _inherit_licenses(
        materialize(
            file_licenses.withColumn("license", declared_license),
            "stated",
            checkpoint_dir,
        )
    )


def _find_best_matches(
    scanned: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``wording`` that matches a template."""
    # Statements get negative indices ending at -1, which holds all keyword sentences concatenated.
    # Fallbacks are indexed from 0 in text order.
    exploded_texts = posexplode(concat("statements", "fallbacks")).alias(
        "place", "text"
    )
    candidates = scanned.select(
        "wording", size("statements").alias("n_statements"), exploded_texts
    )
    candidates = candidates.select(
        "wording", (col("place") - col("n_statements")).alias("number"), "text"
    ).distinct()
    matches = _cosine_similarities(candidates, templates).filter(
        col("similarity") >= min_similarity
    )

    candidate_idx = col("number")
    is_fallback_license = col("license") == FALLBACK_LICENSE
    # The concatenated keyword sentences may be missing a clause, so a match on them doesn't rule out the fallbacks.
    has_primary_match = bool_or((candidate_idx < -1) & ~is_fallback_license).over(
        Window.partitionBy("wording")
    )
    is_eligible_passage = (
        ~col("is_settled")
        & ~is_fallback_license
        & (col("similarity") >= _NEAR_EXACT_SIMILARITY)
    )
    matches = matches.withColumn("is_settled", has_primary_match).filter(
        (candidate_idx < 0) | is_eligible_passage
    )
    sort_order = [
        when(candidate_idx >= 0, candidate_idx).asc_nulls_last(),
        *_license_sort_order(),
    ]
    return top_n_per_group(matches, ["wording"], sort_order, 1).select(
        "wording", "license", "similarity"
    )


def _extract_statements(text: Column, is_license_file: Column) -> Column:
    """Extract the candidate statements to match against templates, or null if the text has no keyword.

    License files yield their title paragraphs and full text. Other files yield their keyword sentences individually,
    by paragraph and in context. In both cases, the last element is all keyword sentences concatenated.
    """

    def join_keyword_sentences(passage: Column) -> Column:
        return array_join(_split_and_filter_by_keyword(passage, _SENTENCE_BREAK), " ")

    paragraphs = _split_and_filter_by_keyword(text, _PARAGRAPH_BREAK)
    headers = concat(
        _split_and_filter_by_keyword(text, _SENTENCE_BREAK),
        transform(paragraphs, join_keyword_sentences),
        _extract_passages(text),
    )
    # A license text may mention other licenses further down, so its later paragraphs are used only as fallbacks.
    statements = when(
        is_license_file, array_append(F.slice(paragraphs, 1, _TITLE_PARAGRAPHS), text)
    ).otherwise(headers)
    return when(
        text.rlike(_KEYWORD_PATTERN),
        array_append(array_distinct(statements), join_keyword_sentences(text)),
    )


def _extract_passages(text: Column) -> Column:
    """Extract each full paragraph containing a keyword and each run of such paragraphs, ordered by end position.

    Each run is also included trimmed to its first and last keyword lines, since code may be adjacent to a header
    with no blank line in between.
    """

    def expand_run(run: Column) -> Column:
        return concat(
            _split_and_filter_by_keyword(run, _PARAGRAPH_BREAK),
            array(regexp_extract(run, _KEYWORD_SPAN_PATTERN, 0), run),
        )

    paragraphs = F.filter(
        split(text, _PARAGRAPH_BREAK), lambda paragraph: paragraph.rlike(r"\p{L}")
    )
    masked = transform(
        paragraphs,
        lambda paragraph: when(paragraph.rlike(_KEYWORD_PATTERN), paragraph).otherwise(
            _GAP_TOKEN
        ),
    )
    runs = _split_and_filter_by_keyword(
        array_join(masked, "\n\n"), rf"(?:\n\n)?{_GAP_TOKEN}(?:\n\n)?"
    )
    return flatten(transform(runs, expand_run))


def _split_and_filter_by_keyword(passage: Column, separator: str) -> Column:
    return F.filter(
        split(passage, separator), lambda segment: segment.rlike(_KEYWORD_PATTERN)
    )


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the log-scaled frequency ``tf`` of each unigram and bigram ``term`` in each ``text``."""
    words = texts.select(
        *keys, regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams = zip_with(
        "words", F.slice("words", 2, size("words")), lambda a, b: concat(a, lit(" "), b)
    )
    terms = words.select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index from ``term`` to its ``idf`` and ``postings`` (L2-normalized weight per template)."""
    texts = [
        (name, text)
        for name, variants in templates.items()
        for text in (f"SPDX-License-Identifier: {name}", *variants)
    ]
    rows = array(
        *(
            struct(lit(template_id), lit(name), lit(text))
            for template_id, (name, text) in enumerate(texts)
        )
    )
    templates_df = (
        spark.range(1).select(inline(rows)).toDF("template", "license", "text")
    )
    idf = 1 + ln((1 + len(texts)) / (1 + count("*").over(Window.partitionBy("term"))))
    term_stats = _term_frequencies(templates_df, ["template", "license"]).withColumn(
        "idf", idf
    )
    weight = col("tf") * col("idf")
    normalized = term_stats.withColumn(
        "weight", weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    return normalized.groupBy("term", "idf").agg(
        collect_list(struct("template", "license", "weight")).alias("postings")
    )


def _cosine_similarities(
    candidates: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the cosine ``similarity`` between each statement and each template that shares a term with it."""
    keys = ["wording", "number"]
    # The index is safe to broadcast because its size depends only on the templates, not on the corpus.
    index = broadcast(_build_template_index(candidates.sparkSession, templates))
    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF.
    weight = col("tf") * coalesce("idf", lit(1.0))
    matched_term = when(
        col("postings").isNotNull(), struct(weight.alias("own"), "postings")
    )
    vectors = (
        _term_frequencies(candidates, keys)
        .join(index, "term", "left")
        .groupBy(*keys)
        .agg(
            sqrt(F.sum(weight**2)).alias("norm"),
            collect_list(matched_term).alias("terms"),
        )
    )
    weight_pairs = vectors.select(*keys, "norm", inline("terms")).select(
        *keys, "norm", "own", inline("postings")
    )
    similarity = F.round(F.sum(col("own") * col("weight") / col("norm")), 9).alias(
        "similarity"
    )
    return weight_pairs.groupBy(*keys, "template", "license").agg(similarity)


def _license_sort_order() -> list[Column]:
    return [
        col("license") == UNRECOGNISED_LICENSE,
        col("license") == FALLBACK_LICENSE,
        desc("similarity"),
        col("license"),
    ]


def _inherit_licenses(file_licenses: DataFrame) -> DataFrame:
    keys = ["repo", "folder"]
    license_info = struct("license", "similarity", col("path").alias("license_path"))
    folder_licenses = top_n_per_group(
        file_licenses.filter("is_license_file"),
        keys,
        [*_license_sort_order(), "path"],
        1,
    )
    folder_licenses = folder_licenses.select(
        "repo", col("folder").alias("ancestor"), license_info.alias("inherited")
    )

    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folder_ancestors = (
        file_licenses.select(keys)
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    ancestor_licenses = salted_join(
        folder_ancestors, folder_licenses, ["repo", "ancestor"]
    )
    nearest_licenses = ancestor_licenses.groupBy(keys).agg(
        max_by("inherited", size("ancestor")).alias("inherited")
    )

    has_declared_license = col("license").isNotNull()
    origin = when(col("is_license_file"), "license_file").when(
        has_declared_license, "header"
    )
    origin = (
        origin.when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin")
    )
    resolved = when(has_declared_license, license_info).otherwise(col("inherited"))
    license, similarity, license_path = (
        resolved[name].alias(name) for name in ("license", "similarity", "license_path")
    )
    joined = salted_join(file_licenses, nearest_licenses, keys, "left")
    return joined.select(
        "doc_id", "repo", "path", license, similarity, origin, license_path
    )
