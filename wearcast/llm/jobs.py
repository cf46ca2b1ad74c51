"""Jobs that apply the corpus operators to a data directory and return row-level reports.

Reports contain hashes instead of texts and token ids, so that two runs or two systems can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wearcast.llm import bpe
from wearcast.llm.columns import sanitize_text
from wearcast.llm.pii import PiiModel
from wearcast.llm.pii_candidates import BASE_KINDS
from wearcast.llm.quality import QualityModel
from wearcast.llm.search import quantize, top_k
from wearcast.llm.simhash import group_near_duplicates
from wearcast.llm.steps import (
    BYTE_TOKENIZER,
    END_ID,
    QUALITY_THRESHOLD,
    WORD_TOKENIZER,
    fit_quality_model,
    is_held_out,
    build_packed_pieces,
    read_corpus_table,
)
from wearcast.llm.substrings import remove_repeats
from wearcast.llm.token_store import read_tokens, write_tokens
from wearcast.sources.storage import Location, get_checkpoint_dir


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and report its token count and hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer)
    decoded_df = bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        (octet_length("token_ids") / bpe.TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Pack all documents into 4096-token sequences and report the source and target position of each piece."""
    return build_packed_pieces(
        read_corpus_table(spark, data_dir), tokenizer, with_tokens=False
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 35
) -> DataFrame:
    """Remove duplicate passages and report each document's total and removed word counts and remaining text hash."""
    deduped_df = remove_repeats(read_corpus_table(spark, data_dir), min_words)
    normalized_text = trim(
        regexp_replace(sanitize_text("text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pii_spans(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Detect PII and report each document's base span counts by kind, a hash of its base spans, and all its spans.

    The classifier is loaded from ``model_dir`` if given, otherwise it is trained on the input documents.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents_df = read_corpus_table(spark, data_dir)
    model = (
        PiiModel.load(Location(spark, model_dir))
        if model_dir
        else PiiModel.fit(documents_df)
    )
    annotated_df = model.annotate(documents_df)
    base_spans = F.filter("spans", lambda span: span["base"])
    return annotated_df.select(
        "doc_id",
        *(count_spans(base_spans, kind) for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bit_packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Write all documents to token files, then read them back and report each one's offset, length and checksum."""
    tokens_dir = (
        Location(spark, output_dir)
        if output_dir
        else get_checkpoint_dir(spark).new_folder("tokens")
    )
    write_tokens(
        read_corpus_table(spark, data_dir),
        tokens_dir,
        bpe.Vocabulary.load(tokenizer),
        END_ID,
    )
    return read_tokens(tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    df = group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report each document's quality score, predicted label and whether it is in the holdout set.

    The model is loaded from ``model_dir`` if given, otherwise it is trained on the labels in ``data_dir``.
    """
    model = (
        QualityModel.load(Location(spark, model_dir))
        if model_dir
        else fit_quality_model(spark, data_dir)
    )
    scored_df = model.score(read_corpus_table(spark, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` quantized embeddings by inner product, using the ids divisible by ``query_step`` as queries."""
    df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(df.filter(col("vec_id") % query_step == 0), df, k)
