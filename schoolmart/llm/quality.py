"""Score text quality with a :mod:`byte-level convolutional network <.byte_cnn>`.

The model is trained on a bounded sample of labelled documents. Inference reads each text in full
and requires no shuffle. Scores depend only on the text.

Edge cases: null text is treated as empty and scored as one chunk of padding. Null labels are
ignored. If the training data lacks either class, every text gets the smoothed positive label rate,
or 0.5 if there are no labels. Rows are scored independently. An existing ``score`` column is
overwritten; all other columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import byte_cnn
from schoolmart.llm.corpus import collect_sample, get_labelled_texts, write_and_reload
from schoolmart.llm.tasks import map_text_column

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 24 * 2**20
TRAINING_STEPS = 400


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
) -> byte_cnn.ByteCNN:
    """Train on a sample of untruncated labelled texts, capped at ``max_rows`` and ``max_bytes``."""
    with scratch.scope(documents.sparkSession):
        labelled = write_and_reload(
            get_labelled_texts(documents, labels, max_rows).select("text", "label")
        )
        sample = collect_sample(labelled, F.octet_length("text"), max_rows, max_bytes)
    texts = pa.array([row.text for row in sample], pa.string())
    return byte_cnn.fit(texts, np.array([row.label for row in sample]), steps)


def score(documents: DataFrame, model: byte_cnn.ByteCNN) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` has label 1."""
    scores = map_text_column(
        documents.sparkSession, F.col("text"), model.predict, "double"
    )
    return documents.withColumn("score", scores)
