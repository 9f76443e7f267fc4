"""Multinomial naive Bayes over a vocabulary of any size.

Term counts per label are aggregated in Spark. A frequent term occurs with nearly every label, so
joining its counts to each text would shuffle O(texts * labels) data. The most expensive terms are
instead broadcast as a matrix of bounded size, and only the remaining terms' counts are joined.
Per-label scores exist only inside the task that selects a text's best label.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit, monotonically_increasing_id

from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize
from matwarden.sources.shipping import map_batches

_MATRIX_CELLS = 1 << 21
_SCORES_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class _NaiveBayesModel:
    """Sorted labels with their row counts and per-term costs, plus frequent-term score gains."""

    labels: pa.Array
    rows: np.ndarray
    costs: np.ndarray
    terms: pa.Array
    gains: np.ndarray


def classify_terms(
    rows: DataFrame, training_df: DataFrame, smoothing: float = 0.01
) -> DataFrame:
    """Add the most likely ``label`` for each row's ``terms``, and its ``confidence``.

    Both inputs must be materialized and have an array of distinct ``terms``; ``training_df`` also
    has a ``label``. Only labels that co-occur with one of a row's terms are candidates. A row with
    no known term gets the most frequent label. Ties resolve to the smallest label. If there is no
    training data, both columns are null.

    ``smoothing`` is added for every term, however rare, so large values penalize small classes.
    """
    null_predictions = {
        "label": lit(None).cast(training_df.schema["label"].dataType),
        "confidence": lit(None).cast("double"),
    }
    label_stats = aggregate(
        training_df, ["label"], rows="count(*)", length="sum(size(terms))"
    )
    label_stats = label_stats.toArrow().sort_by("label")
    if not len(label_stats):
        return rows.withColumns(null_predictions)
    term_labels_df = training_df.selectExpr("explode(terms) AS term", "label")
    counts_df = aggregate(term_labels_df, ["term", "label"], seen="count(*)")
    vocabulary_df = materialize(
        aggregate(
            counts_df,
            ["term"],
            counts="collect_list((label, seen))",
            weight="sum(seen) * count(*)",
        )
    )
    frequent_df = materialize(
        vocabulary_df.orderBy(desc("weight"), "term").limit(
            _MATRIX_CELLS // max(len(label_stats), 64)
        )
    )
    frequent_table = frequent_df.toArrow()
    labels = label_stats["label"].combine_chunks()
    model = _NaiveBayesModel(
        labels=labels,
        rows=label_stats["rows"].to_numpy(),
        costs=np.log(
            label_stats["length"].to_numpy() / smoothing + max(vocabulary_df.count(), 1)
        ),
        terms=frequent_table["term"].combine_chunks(),
        gains=_compute_score_gains(
            frequent_table["counts"].combine_chunks(), labels, smoothing
        ),
    )

    texts_df = materialize(rows.withColumn("_text", monotonically_increasing_id()))
    terms_df = texts_df.selectExpr("_text", "explode(terms) AS term")
    terms_df = null_safe_join(
        terms_df, broadcast(frequent_df.select("term")), ["term"], "left_anti"
    )
    # Force a sort-merge join: the planner estimates the exploded terms at the size of their source
    # texts and might broadcast them.
    matched_df = null_safe_join(terms_df, vocabulary_df.hint("merge"), ["term"])
    # Sort so that identical texts sum their gains in the same order.
    rare_counts_df = aggregate(
        matched_df,
        ["_text"],
        _rare="count(*)",
        _counts="flatten(sort_array(collect_list(counts)))",
    )
    texts_df = texts_df.join(rare_counts_df, "_text", "left").drop("_text")
    schema = rows.withColumns(null_predictions).schema
    return map_batches(
        texts_df, _classify_batches, schema, model=model, smoothing=smoothing
    )


def _classify_batches(
    batches: Iterable[pa.RecordBatch], model: _NaiveBayesModel, smoothing: float
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _SCORES_AT_ONCE // len(model.labels))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            label_indices, confidence = _predict_labels(chunk, model, smoothing)
            chunk = chunk.drop_columns(["_rare", "_counts"])
            chunk = chunk.append_column("label", model.labels.take(label_indices))
            yield chunk.append_column("confidence", pa.array(confidence))


def _predict_labels(
    texts: pa.RecordBatch, model: _NaiveBayesModel, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted label as an index into ``model.labels``, and its confidence."""
    gains = _compute_score_gains(texts["_counts"], model.labels, smoothing)
    term_ids = (
        pc.index_in(texts["terms"].flatten(), model.terms).fill_null(-1).to_numpy()
    )
    num_frequent = np.bincount(
        _list_parent_indices(texts["terms"])[term_ids >= 0], minlength=len(texts)
    )
    term_ids = term_ids[term_ids >= 0]
    offsets = num_frequent.cumsum() - num_frequent
    for position in range(num_frequent.max()):
        text_indices = np.flatnonzero(num_frequent > position)
        gains[text_indices] += model.gains[term_ids[offsets[text_indices] + position]]
    num_known = num_frequent + texts["_rare"].fill_null(0).to_numpy()
    # Score every known term as if unseen with the label; the gains correct for observed counts.
    scores = np.round(np.log(model.rows) + gains - np.outer(num_known, model.costs), 9)
    scores[(gains == 0) & (num_known > 0)[:, None]] = -np.inf
    confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    confidence[num_known == 0] = model.rows.max() / model.rows.sum()
    return scores.argmax(axis=1), confidence


def _compute_score_gains(
    counts: pa.ListArray, labels: pa.Array, smoothing: float
) -> np.ndarray:
    """Return the log-likelihood gain that each list of counts contributes to each label."""
    gains = np.zeros((len(counts), len(labels)))
    entries = counts.flatten()
    indices = (
        _list_parent_indices(counts),
        pc.index_in(entries.field("label"), labels).to_numpy(),
    )
    np.add.at(gains, indices, np.log1p(entries.field("seen").to_numpy() / smoothing))
    return gains


def _list_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )
