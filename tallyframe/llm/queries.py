"""Queries that run the operators with production settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    backoff,
    decontamination,
    main_text,
    near_duplicates,
    personal_data,
    pieces,
    quality_model,
    quality_rules,
    repeated_text,
    secret_scan,
)
from tallyframe.llm.frames import stage
from tallyframe.llm.piece_lattice import load_lattice
from tallyframe.llm.tables import is_held_out, read_training_labels, read_table
from tallyframe.sources.workspace import create_scratch_folder


def repeated_text_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    with create_scratch_folder(spark) as scratch:
        documents = read_table(spark, data_dir, "documents")
        digests = repeated_text.remove_repeated_text(documents, scratch=scratch).select(
            "doc_id",
            "n_bytes",
            "n_removed",
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
        return stage(digests)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using four-word shingles and a similarity threshold of 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_clusters(
        documents, near_duplicates.NearDuplicateConfig(shingle_words=4)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff.backoff_scores(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and `kept` flag from staged rule results."""
    rule_results = stage(
        quality_rules.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words filtered out by each rule of each policy."""
    rule_results = quality_rules.evaluate_rules(
        read_table(spark, data_dir, "documents")
    )
    return quality_rules.compute_ablations(rule_results)


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    lattice = load_lattice(spark, model_path)
    encoded = pieces.encode_documents(read_table(spark, data_dir, "documents"), lattice)
    return pieces.with_verification(encoded, lattice)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from the benchmark."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core detectors."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _summarize_spans(
        findings, [detector.kind for detector in personal_data.CORE_DETECTORS]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the known patterns."""
    documents = read_table(spark, data_dir, "documents")
    log_ratios = secret_scan.fit_log_ratios(
        secret_scan.generate_seed_samples(documents)
    )
    findings = secret_scan.find_secrets(documents, log_ratios)
    return _summarize_spans(
        findings, [pattern.kind for pattern in secret_scan.PATTERNS]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the `held_out` third's labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_model.fit_quality_model(
        documents, read_training_labels(spark, data_dir)
    )
    return quality_model.score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_passages",
    )


def _summarize_spans(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return span counts and a digest for `kinds`, plus all spans formatted as `kind:start:end`."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
