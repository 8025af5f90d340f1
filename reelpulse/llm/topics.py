"""Topic clustering for a corpus without a topic column, so that data mixing can balance topics.

Each document is represented by its distinct terms, hashed into buckets and weighted by inverse document frequency
(IDF). The vectors are clustered with spherical k-means (Dhillon and Modha, 2001). Languages share few terms, so a joint
fit would only separate the languages. Each language is therefore clustered independently and its topics are numbered
by size: topic 0 is the dominant topic in every language, so topic targets do not conflict with language targets.

The text is scanned once. Each iteration then reads two bytes per term for all rows and shuffles only per-task partial
sums. These sums are integers, so the fit is deterministic regardless of partitioning or task retries.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.frames import text_bytes, with_struct_fields
from reelpulse.llm.words import Words
from reelpulse.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    apply_arrow_udf,
    sum_segments,
    iter_slices,
    build_struct_array,
)
from reelpulse.operators.ordering import top_per_group
from reelpulse.sources.workspace import staged

BUCKETS = 1 << 13

_TERM_BYTES = 4
_BUCKET_DTYPE = np.dtype("<u2")
# Scale factor for representing fractions as fixed-point integers.
_FIXED_POINT_SCALE = 1 << 20
_ROWS_PER_TASK = 200_000
_SEEDING_STEPS = 20
_CENTRES_PER_TOPIC = 2


class ClusteringConfig(NamedTuple):
    """Settings for fitting ``topics`` clusters in each of the most frequent ``languages``; the rest are pooled.

    Centroids are initialized from ``seed_rows`` documents per language and updated over all rows until the relative
    gain in similarity falls below ``min_gain`` or ``max_passes`` is reached. Extra centroids capture topics that are
    underrepresented in the seed sample; the closest clusters are merged at the end.
    """

    topics: int = 8
    languages: int = 7
    seed_rows: int = 512
    min_gain: float = 0.01
    max_passes: int = 10


class Terms(NamedTuple):
    """Sparse terms: document ``t`` has distinct ``buckets`` from offset ``bounds[t]`` and language index ``languages[t]``."""

    buckets: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray

    @classmethod
    def of(cls, words: Words, languages: pa.Array) -> "Terms":
        """Build hashed terms from words of at least four bytes."""
        is_term = words.ends - words.starts >= _TERM_BYTES
        keys = np.sort(
            words.owners[is_term] * BUCKETS
            + (words.hashes[is_term] % np.uint64(BUCKETS)).astype(np.int64)
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        offsets = np.searchsorted(keys, np.arange(len(languages) + 1) * BUCKETS)
        return cls(
            (keys % BUCKETS).astype(_BUCKET_DTYPE),
            offsets,
            languages.to_numpy().astype(np.int64),
        )

    @classmethod
    def stored(cls, batch: pa.RecordBatch) -> "Terms":
        """Deserialize a batch with a packed ``terms`` column and a ``language`` column."""
        data, offsets = flatten_binary_array(batch["terms"])
        return cls(
            data.view(_BUCKET_DTYPE),
            offsets // _BUCKET_DTYPE.itemsize,
            batch["language"].to_numpy().astype(np.int64),
        )

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per term."""
        return np.repeat(values, np.diff(self.bounds))

    def sums(self, weight_tables: np.ndarray) -> np.ndarray:
        """For each table of whole numbers by language and bucket, each text's sum over its terms."""
        indices = self.per_term(self.languages * BUCKETS) + self.buckets
        return np.array(
            [
                sum_segments(table.ravel()[indices], self.bounds)
                for table in weight_tables
            ]
        )


class TopicModel(NamedTuple):
    """Hashes of the individually clustered ``languages``, and ``weights`` indexed by topic, language and bucket."""

    languages: list[int]
    weights: np.ndarray

    def nearest(self, terms: Terms) -> np.ndarray:
        """Return the topic of each document's most similar centroid. Ties go to the lowest index."""
        return terms.sums(self.weights).argmax(axis=0)


def fit_topics(
    documents: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> TopicModel:
    """Fit topics on the full ``text`` of all rows, per ``lang`` if present. Seed rows are sampled by ``doc_id``.

    Null is treated as a language. Documents without terms are skipped and duplicate rows are all counted. Empty input
    yields a model that always predicts topic 0. ``config`` determines the model size: 32 KB per topic and language.
    """
    language_counts = documents.groupBy(
        _language_hash(documents).alias("language")
    ).count()
    languages = [
        row["language"]
        for row in language_counts.orderBy(F.desc("count"), "language").take(
            config.languages
        )
    ]
    shape = config.topics * _CENTRES_PER_TOPIC, len(languages) + 1

    with staged(_extract_terms(documents, languages)) as staged_df:
        parallelism = staged_df.sparkSession.sparkContext.defaultParallelism
        terms_df = staged_df.coalesce(
            max(parallelism, staged_df.count() // _ROWS_PER_TASK)
        )
        doc_frequencies, doc_counts = _aggregate_by_topic(
            terms_df, (1, shape[1]), _assign_unit_weights
        )
        idf = np.log((doc_counts[0, :, None] + 1) / (doc_frequencies[0] + 0.5))
        squared_idf = np.ceil(idf**2 * _FIXED_POINT_SCALE).astype(np.int64)

        def build_model(centroids: np.ndarray) -> TopicModel:
            return TopicModel(
                languages,
                np.rint(
                    _normalize_vectors(centroids) * idf * _FIXED_POINT_SCALE
                ).astype(np.int32),
            )

        centroids = _init_centroids(staged_df, idf, shape[0], config.seed_rows)
        sizes, similarity = np.zeros(shape), 0.0
        for _ in range(config.max_passes):
            sums, sizes = _aggregate_by_topic(
                terms_df,
                shape,
                partial(_assign_nearest_centroid, build_model(centroids), squared_idf),
            )
            centroids = sums * idf
            previous_similarity, similarity = (
                similarity,
                np.linalg.norm(centroids, axis=-1).sum(),
            )
            if similarity <= previous_similarity * (1 + config.min_gain):
                break
    merged = [
        _merge_clusters(centroids[:, language], sizes[:, language], config.topics)
        for language in range(shape[1])
    ]
    return build_model(np.stack(merged, axis=1))


def with_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Add or replace ``n_tokens`` (the word count of the full ``text``) and ``topic`` (null if it has no terms).

    Rows are scored independently without a shuffle, so duplicates get the same result and empty input stays empty.
    """

    def predict_topics(texts: pa.Array, languages: pa.Array) -> pa.Array:
        words = Words(texts, fold_case=True)
        terms = Terms.of(words, languages)
        return build_struct_array(
            n_tokens=words.counts,
            topic=pa.array(model.nearest(terms), mask=np.diff(terms.bounds) == 0),
        )

    columns = text_bytes("text"), _language_index(documents, model.languages)
    return with_struct_fields(
        documents,
        apply_arrow_udf(
            documents, predict_topics, "n_tokens LONG, topic LONG", *columns
        ),
    )


def _language_hash(documents: DataFrame) -> Column:
    return F.xxhash64(
        (F.col("lang") if "lang" in documents.columns else F.lit(None)).cast("string")
    )


def _language_index(documents: DataFrame, languages: list[int]) -> Column:
    """Return the 1-based index of each row's language in ``languages``, or 0 if it is not listed."""
    return F.array_position(
        F.lit(languages).cast("array<long>"), _language_hash(documents)
    )


def _extract_terms(documents: DataFrame, languages: list[int]) -> DataFrame:
    def pack_terms(texts: pa.Array, language_indices: pa.Array) -> pa.Array:
        words = Words(texts, fold_case=True)
        terms = Terms.of(words, language_indices)
        packed = build_binary_array(
            terms.buckets.view(np.uint8), terms.bounds * _BUCKET_DTYPE.itemsize
        )
        return build_struct_array(n_tokens=words.counts, terms=packed)

    language = _language_index(documents, languages).alias("language")
    df = documents.select("text", language, F.xxhash64("doc_id").alias("chance"))
    packed = apply_arrow_udf(
        df,
        pack_terms,
        "n_tokens LONG, terms BINARY",
        text_bytes("text"),
        F.col("language"),
    )
    return with_struct_fields(df, packed).drop("text").filter("length(terms) > 0")


def _assign_unit_weights(terms: Terms, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    return np.zeros_like(tokens), np.ones_like(tokens), np.ones_like(tokens)


def _assign_nearest_centroid(
    model: TopicModel, squares: np.ndarray, terms: Terms, tokens: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign each document to its nearest centroid, weighted by its inverse L2 norm so that all contribute equally."""
    norms = np.sqrt(terms.sums(squares[None])[0] / _FIXED_POINT_SCALE)
    return (
        model.nearest(terms),
        np.ceil(_FIXED_POINT_SCALE / norms.clip(1)).astype(np.int64),
        tokens,
    )


def _aggregate_by_topic(
    terms_df: DataFrame, shape: tuple[int, int], assign: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Sum bucket weights and sizes per topic and language. ``assign`` returns each document's topic, weight and size."""
    num_clusters = shape[0] * shape[1]
    schema = "slab LONG, sums BINARY"

    def serialize_sums(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(nonempty_clusters := np.flatnonzero(sums[:, -1])):
            yield pa.record_batch(
                {
                    "slab": nonempty_clusters,
                    "sums": [sums[cluster].tobytes() for cluster in nonempty_clusters],
                }
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_clusters, BUCKETS + 1), np.int64)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["terms"])
        ):
            terms = Terms.stored(chunk)
            topics, weights, sizes = assign(terms, chunk["n_tokens"].to_numpy())
            offsets = (topics * shape[1] + terms.languages) * (BUCKETS + 1)
            np.add.at(
                sums.ravel(),
                terms.per_term(offsets) + terms.buckets,
                terms.per_term(weights),
            )
            np.add.at(sums.ravel(), offsets + BUCKETS, sizes)
        return serialize_sums(sums)

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((num_clusters, BUCKETS + 1), np.int64)
        for batch in batches:
            for cluster, packed_sums in zip(batch["slab"].to_numpy(), batch["sums"]):
                sums[cluster] += np.frombuffer(packed_sums.as_buffer(), np.int64)
        return sums

    partial_sums = (
        terms_df.select("language", "n_tokens", "terms")
        .mapInArrow(aggregate_partition, schema)
        .repartition("slab")
    )
    merged = partial_sums.mapInArrow(
        lambda batches: serialize_sums(merge_partial_sums(batches)), schema
    )
    totals = merge_partial_sums(merged.toArrow().to_batches()).reshape(
        *shape, BUCKETS + 1
    )
    return totals[..., :-1], totals[..., -1]


def _init_centroids(
    terms_df: DataFrame, idf: np.ndarray, num_centroids: int, seed_rows: int
) -> np.ndarray:
    seeds = (
        top_per_group(terms_df, ["language"], "chance, terms", seed_rows)
        .toArrow()
        .sort_by("position")
    )
    centroids = np.zeros((num_centroids, *idf.shape))
    for language in np.unique(seeds["language"]):
        (batch,) = (
            seeds.filter(seeds["language"].to_numpy() == language)
            .combine_chunks()
            .to_batches()
        )
        terms = Terms.stored(batch)
        vectors = np.zeros((len(batch), BUCKETS), np.float32)
        vectors[terms.per_term(np.arange(len(batch))), terms.buckets] = idf[
            language, terms.buckets
        ]
        vectors = _normalize_vectors(vectors)
        centroids[:, language] = _compute_memberships(vectors, num_centroids) @ vectors
    return centroids


def _compute_memberships(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the cluster membership matrix from k-means on a truncated SVD, which suppresses random term overlap."""
    eigenvalues, eigenvectors = np.linalg.eigh(vectors @ vectors.T)
    points = _normalize_vectors(
        eigenvectors[:, -num_clusters:] * np.sqrt(eigenvalues[-num_clusters:].clip(0))
    )
    nonzero_points = points[points.any(axis=1)]
    centroids = nonzero_points[:1]
    while len(centroids) < num_clusters:
        centroids = np.vstack(
            [
                centroids,
                nonzero_points[(centroids @ nonzero_points.T).max(axis=0).argmin()],
            ]
        )
    for _ in range(_SEEDING_STEPS):
        memberships = (centroids @ points.T).argmax(axis=0) == np.arange(num_clusters)[
            :, None
        ]
        centroids = _normalize_vectors(memberships @ points)
    return memberships


def _merge_clusters(sums: np.ndarray, sizes: np.ndarray, num_topics: int) -> np.ndarray:
    """Greedily merge the pairs with the smallest similarity loss and return the vector sums, largest cluster first."""
    while len(sums) > num_topics:
        gram_matrix = sums @ sums.T
        squared_norms, (left, right) = gram_matrix.diagonal(), np.triu_indices(
            len(sums), 1
        )
        merged_norms = np.sqrt(
            squared_norms[left] + squared_norms[right] + 2 * gram_matrix[left, right]
        )
        best = (
            np.sqrt(squared_norms[left]) + np.sqrt(squared_norms[right]) - merged_norms
        ).argmin()
        pair = [left[best], right[best]]
        sums = np.vstack([np.delete(sums, pair, axis=0), sums[pair].sum(axis=0)])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return sums[np.argsort(-sizes, kind="stable")]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
