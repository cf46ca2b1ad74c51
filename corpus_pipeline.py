"""Build packed training sequences from raw documents: filter, deduplicate, redact PII and pack.

Each stage reads the full output of the previous stage and is written to Parquet. The schema is preserved until
packing, and ``n_chars`` is kept in sync with the text. Null ids and texts, duplicate rows and empty tables are
handled as documented by each operator; extra columns pass through unchanged, regardless of their names.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from wearcast.llm.pii import PiiModel
from wearcast.llm.runtime import releasing_shuffles
from wearcast.llm.simhash import drop_near_duplicates
from wearcast.llm.steps import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    build_packed_pieces,
    read_corpus_table,
)
from wearcast.llm.substrings import remove_repeats
from wearcast.session import build_session
from wearcast.sources.outputs import Outputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return fit_quality_model(spark, sf_dir).keep(docs, QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 35 or more words. Fully duplicated documents are kept with empty text."""
    return _update_char_count(remove_repeats(docs, min_words=35, report=False))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags such as ``<EMAIL>``."""
    return _update_char_count(PiiModel.fit(docs).redact(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4096-token sequences, returning one row per piece with its token ids and position."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", remove_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, write each output under its stage name, and return the last."""
    outputs = Outputs.of(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        stage_df = stage_fn(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = outputs.table(stage_name, stage_df)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    char_count = coalesce(
        length("text").cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return docs.withColumn("n_chars", char_count)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
