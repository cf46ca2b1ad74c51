"""Settings and steps shared by the corpus jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from wearcast.llm.bpe import Vocabulary
from wearcast.llm.packing import pack_documents
from wearcast.llm.quality import QualityModel
from wearcast.sources.tables import require_table_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the table ``name`` from ``data_dir``."""
    return spark.read.parquet(require_table_location(spark, data_dir, name).path)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the documents and labels in ``data_dir``, excluding held-out labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityModel.fit(read_corpus_table(spark, data_dir), train_labels)


def build_packed_pieces(
    documents: DataFrame, tokenizer: str = WORD_TOKENIZER, with_tokens: bool = True
) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_TOKENS`` and return each piece with its sequence id and offset."""
    pieces = pack_documents(
        documents,
        Vocabulary.load(tokenizer),
        END_ID,
        SEQUENCE_TOKENS,
        with_tokens=with_tokens,
    )
    layout_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select([*layout_cols, "token_ids"] if with_tokens else layout_cols)
