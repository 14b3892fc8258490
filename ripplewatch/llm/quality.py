"""Training data quality filtering: two hard rules, then boosted trees over text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from ripplewatch.llm.monotone_trees import BoostedTrees, BoostingParams
from ripplewatch.llm.tasks import (
    apply_in_chunks,
    staging,
    make_struct_array,
    text_or_empty,
)
from ripplewatch.llm.text_statistics import (
    COUNT_NAMES,
    FEATURE_NAMES,
    compute_text_statistics,
)
from ripplewatch.sources.storage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_DOCUMENTS = 30_000

# The score is non-decreasing in features marked 1 and non-increasing in features marked -1.
# This prevents label noise from teaching the model to score low-quality outliers highly.
MONOTONE_CONSTRAINTS = {
    "n_words": 1,
    "letter_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "top_word_share": -1,
    "letterless_word_share": -1,
}


def _features(texts: pa.Array) -> pa.Array:
    statistics = compute_text_statistics(texts)
    return make_struct_array(
        **{name: statistics[name].astype(np.float64) for name in FEATURE_NAMES}
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model of ``labels.quality`` (0 or 1) on at most ``max_documents`` labelled documents.

    Documents are sampled by id hash, so the model does not depend on row order. Null ids and null
    labels are ignored, multiple labels for an id are averaged, and only one text is used per id.
    With no labels, the model predicts 0.5.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(avg(col("quality").cast("double")).alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    feature_schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    with staging(docs.sparkSession):
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(materialize(sampled_labels)), "doc_id")
            .withColumn(
                "features",
                apply_in_chunks(_features, feature_schema, text_or_empty("text")),
            )
            .groupBy("doc_id", "target")
            .agg(F.max("features").alias("features"))
            .select("doc_id", "target", "features.*")
            .toArrow()
            .sort_by("doc_id")
        )
    return boosting_params.fit(
        np.column_stack([examples[name].to_numpy() for name in FEATURE_NAMES]),
        examples["target"].to_numpy(),
        np.array([monotone_constraints.get(name, 0) for name in FEATURE_NAMES]),
    )


def score_quality(
    text: Column | str, model: BoostedTrees, min_score: float = 0.5
) -> Column:
    """Return a struct of the ``COUNT_NAMES`` fields, ``base_failed``, ``kept`` and ``quality_score``.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words (including null and empty texts)
    or more than ``MAX_REPEAT_PERCENT`` percent of their words in repeated passages. Other texts are
    ``kept`` if they score at least ``min_score``. Each row is scored independently on its full text.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        n_words = statistics["n_words"]
        n_repeated = statistics["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        scores = model.probabilities(
            np.column_stack([statistics[name] for name in FEATURE_NAMES])
        )
        return make_struct_array(
            **{name: statistics[name] for name in COUNT_NAMES},
            base_failed=failed,
            kept=~failed & (scores >= min_score),
            quality_score=scores,
        )

    count_fields = ", ".join(f"{name} long" for name in COUNT_NAMES)
    return_type = (
        f"{count_fields}, base_failed boolean, kept boolean, quality_score double"
    )
    return apply_in_chunks(score_batch, return_type, text_or_empty(text))
