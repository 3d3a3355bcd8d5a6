"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, regardless of column names, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.frames import stage
from tallyframe.llm.near_duplicates import drop_near_duplicates
from tallyframe.llm.piece_lattice import load_lattice
from tallyframe.llm.pieces import encode_documents, with_verification
from tallyframe.llm.quality_model import fit_quality_model, score_quality
from tallyframe.llm.secret_scan import (
    find_secrets,
    fit_log_ratios,
    generate_seed_samples,
)
from tallyframe.llm.tables import (
    read_training_labels,
    read_table,
    configure_arrow_batch_size,
)
from tallyframe.sources.workspace import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as an empty string.

    The classifier is trained on `labels` in `sf_dir`. If no document is labelled, all are kept.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return (
        score_quality(_wrap_rows(docs), model)
        .filter(F.col("score") >= 0.5)
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (similarity threshold 0.8, five-word shingles), keeping the smallest id.

    Rows with no words or no id are not grouped and are kept. Rows with the same id and text are
    deduplicated to one row.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with `benchmark` in `sf_dir`. Null texts are kept."""
    scanned_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter(F.col("n_hit") == 0).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Only `text` and `n_chars` of affected rows change."""
    configure_arrow_batch_size(spark)
    scanned_df = find_secrets(
        _wrap_rows(docs), fit_log_ratios(generate_seed_samples(docs))
    )
    document = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("redacted").cast("long"))
        document = document.withField(
            "n_chars", length.otherwise(F.col("document.n_chars"))
        )
    return scanned_df.select(document.alias("document")).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, verified by decoding. Null text yields no ids."""
    configure_arrow_batch_size(spark)
    lattice = load_lattice(spark)
    return with_verification(encode_documents(docs, lattice), lattice)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result as Parquet.

    A stage's output is deleted as soon as the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, transform in STAGES:
        scratch_dir = create_scratch_folder(spark)
        docs = stage(transform(spark, docs, sf_dir), scratch_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = scratch_dir
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` plus the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("document"))
