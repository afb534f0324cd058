"""Score documents for toxicity with a bidirectional recurrent network over overlapping windows of the full text.

The network is trained on a sample capped by both row count and bytes. Its roughly ten thousand weights are
serialised in the task closure, and scoring requires no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from adfunnel.llm.batches import map_texts, text_bytes
from adfunnel.llm.frames import temp_column_name, staged
from adfunnel.llm.labelled import stratified_sample, positive_rate, clean_labels
from adfunnel.llm.toxicity_model import NetworkSettings, ToxicityModel, fit_toxicity

# Prior toxicity rate for a corpus with no labels: toxic documents are assumed to be rare.
_PRIOR_TOXIC_SHARE = 0.1
_WORD_CHARACTER = r"[\p{Alnum}\P{ASCII}]"


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 2500,
    bytes_per_label: int = 10 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train on `labels` (`doc_id`, `toxic`) using full texts, up to `rows_per_label` and `bytes_per_label` per class.

    Null labels and labels for documents that are missing or have no words are ignored. Unless both classes are present,
    the model scores every text that has words with the smoothed rate of toxic labels.
    """
    labels = clean_labels(labels, "toxic")
    sample = stratified_sample(docs, labels, rows_per_label, settings.seed).filter(
        col("text").rlike(_WORD_CHARACTER)
    )
    texts, is_toxic = _collect_within_byte_limit(staged(sample), bytes_per_label)
    return fit_toxicity(
        texts, is_toxic, positive_rate(labels, _PRIOR_TOXIC_SHARE), settings
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or overwrite `column` with the probability that `text` is toxic, based on its highest-scoring window.

    The score depends only on the text, so duplicate rows get the same score. Null texts and texts with no words
    score 0. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(column, map_texts(partial(_score_batch, model), "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows whose toxicity score is below `threshold`, leaving the columns unchanged."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _collect_within_byte_limit(
    sample: DataFrame, bytes_per_label: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect the full texts that fit within `bytes_per_label`, along with their toxicity labels.

    Sizes are collected first, and texts are selected greedily in `draw` order.
    """
    remaining_bytes = {0: bytes_per_label, 1: bytes_per_label}
    selected_ids = []
    for _, doc_id, label, size in sorted(
        sample.select("draw", "doc_id", "label", octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    selected_docs = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": selected_ids}), sample.select("doc_id").schema
    )
    rows = sorted(
        sample.join(broadcast(selected_docs), "doc_id")
        .select("doc_id", "label", text_bytes())
        .collect()
    )
    return [bytes(text) for *_, text in rows], np.array(
        [row.label for row in rows], bool
    )


def _score_batch(model: ToxicityModel, texts: list[bytes]) -> pa.Array:
    return pa.array(model.scores(texts))
