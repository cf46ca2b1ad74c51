"""Helpers for building small test corpora. All text is synthetic."""

import base64
import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearcast.session import create_small_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id start starts length group shard task part fields rest place id_key text_key fingerprint first root rank "
    "origin folder license wording bag draw label repeat offset _key _salt"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of random pseudo-words with no long repeated phrases."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank, short and very long texts, unusual whitespace, and duplicate ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, "  Two\x0bWORDS joined\n\n"),
        (6, generate_text("long", 30_000)),
        (7, generate_text("twin", 60)),
        (7, generate_text("twin", 60)),
        (7, generate_text("other", 50)),
        (None, generate_text("nameless", 40)),
        (None, None),
        (-(2**63), "İstanbul ΣΑΣ 漢字 😀 é <|endoftext|> it's"),
        (2**63 - 1, "la " * 200),
    ]


def create_documents_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test for column name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(
        n_partitions
    )
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def decode_compact_sketch(encoded: str) -> list[int]:
    """Decode a compact (delta-encoded, base64) sketch into its hashes."""
    if not encoded:
        return []
    hex_digits = base64.b64decode(encoded, validate=True).hex().lstrip("0")
    width = int(hex_digits[1], 16) + 1
    return list(
        accumulate(
            int(hex_digits[start : start + width], 16)
            for start in range(2, len(hex_digits), width)
        )
    )
