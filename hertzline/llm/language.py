"""Language identification: predict the language whose PPM model compresses a text best."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hertzline.llm import frames
from hertzline.llm.batches import byte_lengths
from hertzline.llm.ppm import (
    MAX_ORDER,
    ContextTree,
    GramCounts,
    byte_grams,
    code_lengths,
)
from hertzline.operators.joins import join_lookup
from hertzline.session import spread, temporary_tables

UNDETERMINED = "und"

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}
_BANDS_PER_DOUBLING = 4


class LanguageModel(NamedTuple):
    """A context tree of the given order for each language."""

    order: int
    trees: dict[str, ContextTree]


def fit_language_model(
    labelled_docs: DataFrame, order: int = 4, max_grams: int | None = None
) -> LanguageModel:
    """Fit a context tree per ``lang`` from the byte n-gram counts of each full ``text``.

    Rows where either column is null are ignored; duplicate rows are counted each time. By default
    all n-grams are kept and sent to every task, at up to 56 bytes each. Set ``max_grams`` to bound
    the model size: the rarest n-grams are pruned from the largest trees, but every context keeps
    its unpruned total and branch count.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    is_valid = F.col("lang").isNotNull() & F.col("text").isNotNull()
    rows = labelled_docs.filter(is_valid).select(F.col("lang").cast("string"), "text")
    highest_order_counts = (
        spread(rows)
        .mapInArrow(
            partial(_count_grams, order=order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    suffixes = F.array(
        *(F.shiftright("gram", 8 * (order - k)) for k in range(order + 1))
    )
    counts = (
        highest_order_counts.select(
            "lang", F.posexplode(suffixes).alias("order", "gram"), "count"
        )
        .groupBy("lang", "order", "gram")
        .agg(F.sum("count").alias("count"))
    )
    with temporary_tables(labelled_docs.sparkSession, "languages") as persist:
        all_grams = persist(_with_context_stats(counts))
        grams = (
            all_grams if max_grams is None else _prune_rare_grams(all_grams, max_grams)
        ).toArrow()
    languages = sorted(grams["lang"].unique().to_pylist())
    return LanguageModel(
        order, {lang: _build_context_tree(grams, lang, order) for lang in languages}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` from the full text, without a shuffle.

    The score is the language's posterior probability under a uniform prior. Ties go to the first
    language in code point order. A text that is null or has no letters gets ``und``, score 0 and
    null ``bits_per_byte``, as does every text if the model has no languages.
    """
    scored = frames.with_row_struct(
        docs, _PREDICTION_FIELDS, prediction=_prediction_column(model)
    )
    return scored.select("row.*", "prediction.*")


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter to documents whose language is confidently identified, preserving the input schema.

    Drops texts that are ``und``, are ambiguous between languages, or compress poorly under every
    tree (e.g. an unknown script). If the model has no languages to score against, only texts
    without letters are dropped.
    """
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = frames.with_row_struct(docs, [], prediction=_prediction_column(model))
    return scored.filter(
        (F.col("prediction.score") >= min_score)
        & (F.col("prediction.bits_per_byte") <= max_bits_per_byte)
    ).select("row.*")


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for *_, grams in byte_grams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                gram, count = pa.array(grams).value_counts().flatten()
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(gram)), "gram": gram, "count": count}
                )


def _with_context_stats(counts: DataFrame) -> DataFrame:
    """Add the ``total`` count and number of ``branches`` for each n-gram's context."""
    context_window = Window.partitionBy(
        "lang", "order", F.expr("gram & (shiftleft(1L, 8 * `order`) - 1)")
    )
    return counts.withColumns(
        {
            "total": F.sum("count").over(context_window),
            "branches": F.count("*").over(context_window),
        }
    )


def _prune_rare_grams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Prune whole frequency bands. A kept n-gram's suffixes are at least as frequent, so remain."""
    limit = _grams_per_tree(counts, max_grams)
    banded = counts.withColumn("band", F.floor(_BANDS_PER_DOUBLING * F.log2("count")))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    bands = banded.groupBy("lang", "band").count().withColumn("count", cumulative_count)
    retained_bands = bands.filter(F.col("count") <= limit).drop("count")
    return join_lookup(banded, retained_bands, ["lang", "band"], "left_semi").drop(
        "band"
    )


def _grams_per_tree(counts: DataFrame, max_grams: int) -> int:
    """Return the per-tree n-gram limit: large trees evenly split the budget left by small ones."""
    size_histogram = (
        counts.groupBy("lang")
        .agg(F.count("*").alias("size"))
        .groupBy("size")
        .count()
        .collect()
    )
    budget = max_grams
    remaining_trees = sum(n_trees for _, n_trees in size_histogram)
    for size, n_trees in sorted(size_histogram):
        if size * remaining_trees > budget:
            return budget // remaining_trees
        budget = budget - size * n_trees
        remaining_trees = remaining_trees - n_trees
    return max_grams


def _build_context_tree(grams: pa.Table, lang: str, order: int) -> ContextTree:
    lang_grams = grams.filter(pc.field("lang") == lang)
    levels = (lang_grams.filter(pc.field("order") == k) for k in range(order + 1))
    columns = "gram", "count", "total", "branches"
    return ContextTree(
        [GramCounts(*(level[c].to_numpy() for c in columns)) for level in levels]
    )


def _prediction_column(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(model, texts)

    schema = ", ".join(map(" ".join, _PREDICTION_FIELDS.items()))
    # Mark the UDF nondeterministic, or filter pushdown would score every text twice.
    return F.arrow_udf(predict, schema).asNondeterministic()(
        F.col("text").cast("string")
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    bits = code_lengths(list(model.trees.values()), texts, model.order)
    min_bits = bits.min(axis=1, initial=math.inf)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & np.isfinite(min_bits)
    best_index = np.full(len(texts), len(model.trees))
    score = np.zeros(len(texts))
    if is_scorable.any():
        best_index[is_scorable] = bits[is_scorable].argmin(axis=1)
        score[is_scorable] = 1 / np.exp2(
            min_bits[is_scorable, None] - bits[is_scorable]
        ).sum(axis=1)
    columns = [
        pa.array([*model.trees, UNDETERMINED]).take(best_index),
        pa.array(score),
        pa.array(min_bits / np.maximum(byte_lengths(texts), 1), mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(columns, list(_PREDICTION_FIELDS))
