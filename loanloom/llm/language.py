"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over its hashed byte n-grams. Each language is clustered
into a few centroids, so that different scripts and styles are not averaged together. A text is assigned the language
of the centroid with the highest cosine similarity, and is rejected if that similarity is unusually low.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.arrays import lists_to_matrix, matrix_to_lists
from loanloom.llm.documents import document_key, unwrap_documents, wrap_documents
from loanloom.llm.text import text_or_empty
from loanloom.operators.frames import create_literal_df
from loanloom.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_KMEANS_ITERATIONS = 10
_NUM_REDUCE_TASKS = 16
# A text's length band is the bit length of its n-gram count.
_NUM_LENGTH_BANDS = 34
_MIN_EXAMPLES = 20
_PREDICTION_SCHEMA = "doc_id bigint, text_hash bigint, lang string, held_out boolean, lang_pred string, score double, band bigint"

SparseVector = tuple[np.ndarray, np.ndarray]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash the byte n-grams of the lowercased words, including word boundaries. ``text`` must contain a letter."""
    normalized = b" ".join(
        [b"", *text.lower().encode().translate(_ASCII_LETTERS_ONLY).split(), b""]
    )
    ngrams = byte_values = np.frombuffer(normalized, np.uint8).astype(np.uint32)
    hashes = []
    for ngram_size in _NGRAM_SIZES:
        ngrams = ngrams[:-1] << 8 | byte_values[ngram_size - 1 :]
        hashes.append(ngrams * _GOLDEN_RATIO >> 32 - _FEATURE_BITS)
    return np.concatenate(hashes)


def _count_ngrams(text: str) -> SparseVector:
    return np.unique(_hash_ngrams(text), return_counts=True)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _fit_spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Run spherical k-means seeded with the first vectors. Return up to ``num_clusters`` unit centroids as columns."""
    assignments = range(min(num_clusters, len(vectors)))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((_NUM_FEATURES, num_clusters), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[features, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0])
        assignments = [
            _cosine_similarities(vector, centroids).argmax() for vector in vectors
        ]
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a ``centroids`` matrix with one column per cluster, and each cluster's language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language and cosine similarity, and the text's length band (0 if no letters)."""
        if not _has_letter(text):
            return UNDETERMINED, 0.0, 0
        features, counts = _count_ngrams(text)
        scores = _cosine_similarities(
            _tf_idf(features, counts, self.idf), self.centroids
        )
        return (
            self.languages[scores.argmax()],
            min(float(scores.max()), 1.0),
            int(counts.sum()).bit_length(),
        )


def _sample_by_language(labelled: DataFrame, sample_per_language: int) -> DataFrame:
    """Sample up to ``sample_per_language`` texts per language by hash, deduplicated so copies add no weight."""
    language_counts = (
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    return (
        labelled.join(
            F.broadcast(
                create_literal_df(
                    labelled.sparkSession, language_counts, "lang string, size bigint"
                )
            ),
            "lang",
        )
        .select(
            "lang", "text", F.pmod(F.xxhash64("doc_id", "text"), "size").alias("draw")
        )
        .filter((F.col("draw") < sample_per_language) & F.col("text").rlike(r"\p{L}"))
        .select("lang", "text")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"))),
        )
        .filter(F.col("place") <= sample_per_language)
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute IDF over all texts that contain a letter. Each task emits one count vector, and a few reducers sum them."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for text in filter(
            _has_letter, (text.as_py() for batch in batches for text in batch["text"])
        ):
            # NumPy increments a repeated index only once. The last element holds the document count.
            counts[_hash_ngrams(text)] += 1
            counts[-1] += 1
        yield pa.record_batch({"counts": matrix_to_lists(counts[None])})

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (lists_to_matrix(batch["counts"]).sum(axis=0) for batch in batches),
            np.zeros(_NUM_FEATURES + 1, np.int64),
        )
        yield pa.record_batch({"counts": matrix_to_lists(counts[None])})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "counts array<bigint>"
    )
    counts = lists_to_matrix(
        partial_counts.repartition(_NUM_REDUCE_TASKS)
        .mapInArrow(sum_counts, partial_counts.schema)
        .toArrow()["counts"]
    )
    return 1 + np.log(
        (1 + counts[:, -1].sum()) / (1 + counts[:, :-1].sum(axis=0)), dtype=np.float32
    )


def fit_language_model(
    docs: DataFrame, num_centroids: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Fit up to ``num_centroids`` centroids per ``lang``, using at most ``sample_per_language`` full texts each.

    Document frequencies are computed over all labelled rows, not just the sample. Rows with no label or no
    letters are ignored. Each language is clustered in its own task. The model uses 128 KB per centroid.
    Without training data, it classifies every text as undetermined.
    """

    def fit_centroids(rows: pa.Table) -> pa.Table:
        vectors = [
            _tf_idf(*_count_ngrams(text), idf)
            for text in rows.sort_by("place")["text"].to_pylist()
        ]
        centroids = _fit_spherical_kmeans(vectors, num_centroids).T
        return pa.table(
            {
                "lang": [rows["lang"][0].as_py()] * len(centroids),
                "centroid": matrix_to_lists(centroids),
            }
        )

    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    sample = materialize(
        _sample_by_language(labelled, sample_per_language), "language-sample"
    )
    if sample.isEmpty():
        return LanguageModel(
            np.ones(_NUM_FEATURES, np.float32),
            np.zeros((_NUM_FEATURES, 1), np.float32),
            [UNDETERMINED],
        )
    idf = _compute_idf(labelled)
    centroid_table = (
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(lists_to_matrix(centroid_table["centroid"]).T),
        centroid_table["lang"].to_pylist(),
    )


def _score_documents(
    docs: DataFrame, model: LanguageModel, held_out: Column
) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = zip(*(model.nearest(text.as_py()) for text in batch["text"]))
            passthrough = batch.drop_columns("text")
            column_names = [*passthrough.column_names, "lang_pred", "score", "band"]
            yield pa.record_batch(
                [*passthrough.columns, *map(pa.array, predictions)], column_names
            )

    texts = docs.select(
        document_key(),
        F.col("lang").cast("string"),
        held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    return texts.select("key.*", "lang", "held_out", "text").mapInArrow(
        classify, _PREDICTION_SCHEMA
    )


def _compute_score_thresholds(scored: DataFrame, min_median_ratio: float) -> DataFrame:
    """Compute the minimum score (``least``) per language and length band from all correctly classified training rows.

    Short texts have low, high-variance scores, so the threshold is the smaller of a fraction of the median and
    the lower outer fence (Q1 - 3 * IQR). A group with too few examples is capped at the threshold pooled across
    all languages for that band, falling back to a shorter band if needed. Scores are rounded to two decimals,
    so each group is a histogram of at most 101 bins.
    """
    quartiles = F.percentile(F.round("score", 2), [0.25, 0.5, 0.75])
    examples = scored.filter("NOT held_out AND lang = lang_pred AND band > 0").rollup(
        "band", "lang"
    )
    counts, group_thresholds = {}, {}
    for band, lang, count, (q1, median, q3) in examples.agg(
        F.count("*"), quartiles
    ).collect():
        counts[lang, band], group_thresholds[lang, band] = count, min(
            min_median_ratio * median, q1 - 3 * (q3 - q1)
        )
    threshold_rows, pooled_threshold = [], 0.0
    for band in range(_NUM_LENGTH_BANDS):
        pooled_threshold = (
            group_thresholds[None, band]
            if counts.get((None, band), 0) >= _MIN_EXAMPLES
            else pooled_threshold
        )
        for lang in {lang for lang, _ in counts} - {None}:
            threshold = group_thresholds.get((lang, band), pooled_threshold)
            threshold_rows.append(
                (
                    lang,
                    band,
                    (
                        threshold
                        if counts.get((lang, band), 0) >= _MIN_EXAMPLES
                        else min(threshold, pooled_threshold)
                    ),
                )
            )
    return create_literal_df(
        scored.sparkSession,
        threshold_rows,
        "lang_pred string, band bigint, least double",
    )


def identify_languages(
    docs: DataFrame,
    held_out: Column | None = None,
    min_median_ratio: float = 0.4,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``held_out``, ``lang_pred``, cosine ``score`` and ``rejected`` for each row.

    If no ``model`` is given, one is fitted on the rows that have a ``lang`` and are not ``held_out``. Predictions
    depend only on the text, so identical texts get identical results. Ties are broken by language name. A text
    is rejected if its score is an outlier and below ``min_median_ratio`` times the median for its language and
    length; it is still assigned the nearest language. Null texts and texts with no letters are ``und``, score 0
    and are rejected. If there are no labels, all other texts are also ``und``, but are not rejected.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    scored = materialize(
        _score_documents(
            docs, model or fit_language_model(docs.filter(~held_out)), held_out
        ),
        "languages",
    )
    is_rejected = (F.col("band") == 0) | (F.col("score") < F.zeroifnull("least"))
    with_thresholds = scored.join(
        F.broadcast(_compute_score_thresholds(scored, min_median_ratio)),
        ["lang_pred", "band"],
        "left",
    )
    return with_thresholds.select(
        "doc_id",
        "text_hash",
        "held_out",
        "lang_pred",
        "score",
        is_rejected.alias("rejected"),
    )


def drop_unidentified(docs: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects."""
    rejected = identify_languages(docs, **options).filter("rejected")
    rejected_keys = materialize(
        rejected.select(F.struct("doc_id", "text_hash").alias("key")).distinct(),
        "unidentified",
    )
    return unwrap_documents(
        wrap_documents(docs).join(rejected_keys, "key", "left_anti")
    )
