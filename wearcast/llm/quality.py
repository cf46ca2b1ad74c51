"""Document quality classifier that learns passage attention weights from document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from wearcast.llm.arrays import to_binary_column, flatten_column, to_list_column
from wearcast.llm.attention import AttentionNetwork
from wearcast.llm.columns import sanitize_text, with_struct_fields
from wearcast.llm.passages import N_FEATURES, extract_passage_features
from wearcast.llm.runtime import prepare_workers, materialize
from wearcast.operators.ordering import top_n_per_group
from wearcast.session import create_small_dataframe
from wearcast.sources.storage import Location, scratch

_MODEL_FILE = "quality_model.json"


@dataclass(frozen=True)
class QualityModel:
    """An attention network over passages of ``passage_words`` words. Scores depend only on the document text."""

    network: AttentionNetwork
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        passage_words: int = 48,
        max_documents: int = 20_000,
        max_passages: int = 400_000,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> "QualityModel":
        """Train on 0/1 labels, using a sample capped at ``max_documents`` and ``max_passages``.

        Whole documents are sampled by id hash. Null labels and labels without a matching document are ignored,
        and multiple labels for one id are averaged. If several texts share an id, only one is used.
        With no training data, every score is 0.5.
        """
        spark = documents.sparkSession
        prepare_workers(spark)

        @arrow_udf("binary")
        def features_udf(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts, passage_words)
            return to_binary_column(features.ravel(), offsets * N_FEATURES)

        sampled_labels = (
            labels.select(
                col(id_col).alias("id"), col(label_col).cast("double").alias("label")
            )
            .dropna()
            .groupBy("id")
            .agg(avg("label").alias("label"), xxhash64("id").alias("draw"))
            .orderBy("draw")
            .limit(max_documents)
        )
        texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
        bags = texts.join(broadcast(sampled_labels), "id").select(
            "draw", "label", features_udf(sanitize_text("text")).alias("bag")
        )
        with scratch(spark, "quality") as scratch_dir:
            bags = materialize(
                top_n_per_group(bags, ["draw"], [xxhash64("bag")], 1),
                "bags",
                scratch_dir,
            )
            sample = (
                _limit_bags(bags, max_passages)
                .toArrow()
                .sort_by("draw")
                .combine_chunks()
            )
        values, offsets = flatten_column(sample["bag"].combine_chunks(), np.float32)
        network = AttentionNetwork.fit(
            values.reshape(-1, N_FEATURES),
            offsets // N_FEATURES,
            sample["label"].to_numpy(),
        )
        return cls(network, passage_words)

    def save(self, model_dir: Location) -> None:
        """Save the model as JSON in ``model_dir``, which must not already contain a model."""
        weights = {
            name: values.tolist() for name, values in self.network.weights.items()
        }
        scaling = [self.network.mean.tolist(), self.network.deviation.tolist()]
        (model_dir / _MODEL_FILE).write_json(
            {
                "passage_words": self.passage_words,
                "scaling": scaling,
                "weights": weights,
            }
        )

    @classmethod
    def load(cls, model_dir: Location) -> "QualityModel":
        """Load a saved model, or raise ``FileNotFoundError``."""
        state = (model_dir / _MODEL_FILE).read_json("quality model")
        weights = {name: np.array(values) for name, values in state["weights"].items()}
        return cls(
            AttentionNetwork(*np.array(state["scaling"]), weights),
            state["passage_words"],
        )

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``attention`` (one weight per passage of the full text).

        Existing columns with those names are overwritten; all rows and other columns are preserved.
        Null text is scored as an empty string.
        """
        return with_struct_fields(
            documents, self._judge(documents.sparkSession, text_col)
        )

    def keep(
        self, documents: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.filter(
            self._judge(documents.sparkSession, text_col)["score"] >= threshold
        )

    def _judge(self, spark: SparkSession, text_col: str) -> Column:
        prepare_workers(spark)

        @arrow_udf("struct<score: double, attention: array<float>>")
        def score_udf(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts, self.passage_words)
            result = self.network.forward(features, offsets)
            attention = to_list_column(result.attention.astype(np.float32), offsets)
            return pa.StructArray.from_arrays(
                [result.scores, attention], ["score", "attention"]
            )

        return score_udf(sanitize_text(text_col))


def _limit_bags(bags: DataFrame, max_passages: int) -> DataFrame:
    """Greedily select bags in ``draw`` (id hash) order, skipping any that would exceed the ``max_passages`` budget."""
    selected_hashes = []
    remaining_passages = max_passages
    for id_hash, n_passages in sorted(
        bags.select("draw", octet_length("bag") / (4 * N_FEATURES)).collect()
    ):
        if n_passages <= remaining_passages:
            selected_hashes.append([id_hash])
            remaining_passages -= n_passages
    return bags.join(
        broadcast(
            create_small_dataframe(bags.sparkSession, selected_hashes, "draw long")
        ),
        "draw",
    )
