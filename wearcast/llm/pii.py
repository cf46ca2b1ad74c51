"""PII detection and masking with a weakly supervised span classifier.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A first pass counts
each combination of kind, votes and traits (binary span features) across the corpus. From these counts,
expectation-maximization estimates the labelers' reliabilities, and the resulting soft labels train the classifier
that is applied in a second pass.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from wearcast.llm.attention import sigmoid
from wearcast.llm.columns import sanitize_text
from wearcast.llm.pii_candidates import KINDS, find_candidates
from wearcast.llm.pii_labelers import LABELERS, N_TRAITS, extract_evidence
from wearcast.llm.runtime import prepare_workers
from wearcast.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    log_odds,
    vote_log_odds,
)
from wearcast.sources.storage import Location

_MODEL_FILE = "pii_model.json"
_VOTE_SLICE = slice(1, 1 + len(LABELERS))
_EVIDENCE_SIZE = 1 + len(LABELERS) + N_TRAITS
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "base": pa.bool_(),
    "score": pa.float64(),
}


@dataclass(frozen=True)
class PiiModel:
    """PII span classifier, holding its weights and the estimated reliability of each labeler, keyed by name."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, documents: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> "PiiModel":
        """Fit on all candidate spans in the full texts. If there are none, all labelers are weighted equally."""
        prepare_workers(documents.sparkSession)
        texts = documents.select(sanitize_text(text_col).alias("text"))
        partial_counts = texts.mapInArrow(
            _tally_evidence, "evidence array<tinyint>, n long"
        )
        # Safe to collect: at most one row per combination of kind, votes and traits, regardless of corpus size.
        rows = sorted(partial_counts.groupBy("evidence").agg(F.sum("n")).collect())
        evidence = np.array([row[0] for row in rows], np.int64).reshape(
            -1, _EVIDENCE_SIZE
        )
        votes = evidence[:, _VOTE_SLICE]
        counts = np.array([row[1] for row in rows], np.float64) * votes.any(axis=1)

        reliabilities = estimate_reliabilities(votes, counts)
        features = _build_features(evidence)
        initial_weights = np.zeros(features.shape[1])
        initial_weights[0], initial_weights[_VOTE_SLICE] = vote_log_odds(
            np.zeros(len(LABELERS)), reliabilities
        ), log_odds(reliabilities)
        weights = fit_logistic(
            features,
            sigmoid(vote_log_odds(votes, reliabilities)),
            counts,
            initial_weights,
            penalty=0.01,
        )
        labeler_names = (labeler.__name__ for labeler in LABELERS)
        return cls(
            dict(zip(labeler_names, reliabilities.tolist(), strict=True)),
            weights,
            threshold,
        )

    def save(self, model_dir: Location) -> None:
        """Save the model as JSON in ``model_dir``, which must not already contain one. No document text is stored."""
        (model_dir / _MODEL_FILE).write_json(
            asdict(self) | {"weights": self.weights.tolist()}
        )

    @classmethod
    def load(cls, model_dir: Location) -> "PiiModel":
        """Load a saved model, or raise ``FileNotFoundError``."""
        params = (model_dir / _MODEL_FILE).read_json("personal-data model")
        return cls(**params | {"weights": np.array(params["weights"])})

    def find(self, text: str) -> list[dict]:
        """Return all base spans plus candidates scoring at or above the threshold, sorted by start and then kind."""
        spans = find_candidates(text)
        if not spans:
            return []
        scores = sigmoid(
            _build_features(np.array([extract_evidence(text, span) for span in spans]))
            @ self.weights
        ).tolist()
        scored_spans = zip(spans, scores, strict=True)
        return [
            span._asdict() | {"score": score}
            for span, score in scored_spans
            if span.base or score >= self.threshold
        ]

    def mask(self, text: str) -> str:
        """Replace each PII span with a tag such as ``<EMAIL>``. Overlapping spans are merged under the first tag."""
        parts, cursor = [], 0
        for span in self.find(text):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def annotate(
        self, documents: DataFrame, text_col: str = "text", spans_col: str = "spans"
    ) -> DataFrame:
        """Add the PII spans detected in each text as ``spans_col``.

        Each span has ``kind``, ``start`` and ``end`` (in code points), ``base`` and ``score``. An existing column of
        the same name is replaced; all rows and other columns are preserved. Null or empty text has no spans.
        """
        prepare_workers(documents.sparkSession)

        @arrow_udf(
            "array<struct<kind: string, start: long, end: long, base: boolean, score: double>>"
        )
        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.find(text) for text in texts.to_pylist()],
                pa.list_(pa.struct(_SPAN_FIELDS)),
            )

        return documents.withColumn(spans_col, find_spans(sanitize_text(text_col)))

    def redact(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Mask PII in ``text_col``, preserving all rows, other columns, and texts that are null or have no PII."""
        prepare_workers(documents.sparkSession)

        @arrow_udf("string")
        def mask_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.mask(text) for text in texts.to_pylist()], pa.string()
            )

        return documents.withColumn(
            text_col,
            when(col(text_col).isNotNull(), mask_texts(sanitize_text(text_col))),
        )


def _tally_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (text for batch in batches for text in batch["text"].to_pylist())
    counts = Counter(
        extract_evidence(text, span) for text in texts for span in find_candidates(text)
    )
    if counts:
        yield pa.record_batch(
            {
                "evidence": pa.array(list(counts), pa.list_(pa.int8())),
                "n": list(counts.values()),
            }
        )


def _build_features(evidence: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, labeler votes, one-hot kind and kind-by-trait interactions."""
    kind_one_hot = np.eye(len(KINDS))[evidence[:, 0]]
    interactions = kind_one_hot[:, :, None] * evidence[:, None, _VOTE_SLICE.stop :]
    return np.hstack(
        [
            np.ones((len(evidence), 1)),
            evidence[:, _VOTE_SLICE],
            kind_one_hot,
            interactions.reshape(-1, len(KINDS) * N_TRAITS),
        ]
    )
