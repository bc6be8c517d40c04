"""Queries that run the operators with production parameters on a data directory's corpus tables.

Long outputs, such as token ids and cleaned texts, are reported as SHA-256 digests, which makes runs
cheap to compare. Models are trained on a fixed split of the documents; the rest are `held_out`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    trim,
)

from lapwise.llm import (
    clustering,
    decontamination,
    exact_dedup,
    interpolated_lm,
    jaccard_join,
    language_id,
    lexical_search,
    perspectives,
    pieces,
    pii,
    simhash,
    substring_dedup,
    toxicity,
)
from lapwise.llm.corpus import in_fold, read_corpus_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's `fields` joined by colons."""
    span_strings = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(span_strings, ",")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    scored = interpolated_lm.score_documents(
        _read_documents(spark, data_dir), ~in_fold(0, 10)
    )
    held_out = (~col("training")).alias("held_out")
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as per-speaker training examples, with message and span loss masks."""
    examples = perspectives.render_dialogues_per_participant(
        read_corpus_table(spark, data_dir, "conversations")
    )
    message_mask = col("messages.learned").cast("array<int>").cast("array<string>")
    return examples.select(
        "conv_id",
        "segment",
        "participant",
        _array_size("messages").alias("n_messages"),
        "text",
        array_join(message_mask, "").alias("message_mask"),
        _format_spans(col("loss_spans"), "start", "end").alias("loss_spans"),
        "offset",
        "has_markup",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its seed spans, and all its spans."""
    docs_with_spans = pii.with_pii_spans(_read_documents(spark, data_dir))
    spans = col("spans")
    fields = ("kind", "start", "end")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return docs_with_spans.select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in pii.SEED_REGEXES
        ),
        sha2(_format_spans(filter_spans(*pii.SEED_REGEXES), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, *fields).alias("spans"),
        _array_size(filter_spans(pii.DISCOVERED_KIND)).alias(
            f"n_{pii.DISCOVERED_KIND}"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.compute_benchmark_overlap(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member deduplication keeps."""
    return exact_dedup.find_duplicate_groups(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on two thirds of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    network = language_id.fit_language_network(docs.where(~held_out))
    predictions = language_id.identify_languages(docs, network)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = pieces.encode_documents(
        _read_documents(spark, data_dir), with_decoded=True
    )
    return pieces.with_digests(encoded).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words repeated from earlier ones and a digest of the rest."""
    cleaned = substring_dedup.remove_repeated_passages(_read_documents(spark, data_dir))
    digest = sha2(trim(exact_dedup.collapse_whitespace(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return lexical_search.search_documents(_read_documents(spark, data_dir), benchmark)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster, distance, cluster and total inertia, and centroid digest."""
    result = clustering.cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )

    def lookup_by_cluster(values: list, element_type: str) -> Column:
        return get(lit(values).cast(f"array<{element_type}>"), "cluster")

    centroids = [",".join(map(str, centroid)) for centroid in result.centroids]
    return result.assignments.select(
        "*",
        lookup_by_cluster(result.inertias, "long").alias("cluster_inertia"),
        lit(result.inertia).cast("long").alias("inertia"),
        sha2(lookup_by_cluster(centroids, "string"), 256).alias("centroid_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    return jaccard_join.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, min_percent=85
    )
