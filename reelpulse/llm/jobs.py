"""One job per operator: each takes a SparkSession and a data directory and applies the operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import (
    chat_layouts,
    chat_template,
    hard_negatives,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    quality_ranking,
    repeated_lines,
    repetition,
    token_alignment,
    tokens,
    vector_search,
)
from reelpulse.llm.frames import read
from reelpulse.sources.workspace import checkpoint, staged

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, quantised in steps of 1/256."""
    quantise_sql = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS vector"
    vectors = read(spark, data_dir, "embeddings").selectExpr("vec_id", quantise_sql)
    return vector_search.top_k(
        vectors.filter("vec_id % 50 = 0"), vector_search.build_index(vectors)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality filters."""
    return repetition.evaluate_repetition(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_words",
        "longest_repeat",
        "repeated_spans",
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and SHA-256 digests of the token ids and decoded text."""
    return tokens.round_trip(_read_texts(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicates.find_duplicate_groups(
        _read_texts(spark, data_dir), near_duplicates.LSHForestConfig(shingle_words=4)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus from each document, and report their positions."""
    return repeated_lines.delete_repeats(_read_texts(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    documents = _read_texts(spark, data_dir)
    detections = personal_data.find_personal_data(
        documents, personal_data.fit_to_corpus(documents)
    )

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return detections.withColumn(
        "matched", F.expr("filter(spans, span -> span.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(matched, one -> one.kind = '{kind}'))) AS n_{kind}"
            for kind in personal_data.PATTERNS
        ),
        f"sha2({format_spans_sql('matched')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a ranker trained on 80% of the labels. A score of at least 0.3 predicts good quality."""
    documents = _read_texts(spark, data_dir)
    train_labels = read(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_CONDITION}")
    grades = train_labels.groupBy("doc_id").agg(F.max("quality").alias("grade"))
    ranker = quality_ranking.fit_to_grades(documents, grades)
    ranked = checkpoint(quality_ranking.with_strength(documents, ranker).drop("text"))
    reject_quantile = quality_ranking.find_best_reject_quantile(
        ranked.join(grades, "doc_id", "left"), F.col("grade") > 0
    )
    return quality_ranking.with_quality_decision(
        ranked, reject_quantile, score_at_cut=0.3
    ).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(kept) AS predicted",
        "strength",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read(spark, data_dir, "pages", "page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.fit_weights(pages)).drop("html")


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and sampled copy count for a balanced mix of half the corpus's words."""
    documents = read(spark, data_dir, "documents", "doc_id", "text", "source", "lang")
    features = checkpoint(mixing.with_mixing_features(documents).drop("text"))
    return mixing.compute_sampling_plan(features).selectExpr(
        *features.columns, "rate", "copies", "copies > 0 AS kept", "margin_gap"
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine same-label positives and their hard negatives for every 100th embedding, quantised in steps of 1/256."""
    vectors = hard_negatives.quantise_embeddings(read(spark, data_dir, "embeddings"))
    return hard_negatives.mine(
        vectors.filter("vec_id % 100 = 0"), hard_negatives.build_index(vectors)
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each JSON ``record`` in ``chat_records`` as training text with a loss mask, regardless of its layout."""
    turns = chat_layouts.normalize_turns(
        read(spark, data_dir, "chat_records", "conv_id", "record")
    )
    return chat_template.format_turns(turns).drop("record", "turns")


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report the corpus frequency of its alignment links."""
    alignments = token_alignment.align(_read_texts(spark, data_dir), listing=True)
    digest_sql = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    with staged(
        alignments.selectExpr("* EXCEPT (text, groups)", digest_sql), compression="zstd"
    ) as staged_alignments:
        with_counts = token_alignment.with_link_counts(
            staged_alignments, token_alignment.count_token_pairs(staged_alignments)
        )
        return checkpoint(
            with_counts.select(
                "doc_id",
                "n_a",
                "n_b",
                "n_groups",
                "n_links",
                "n_best",
                "count_sum",
                "groups_sha256",
            )
        )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents", "doc_id", "text")
