"""Per-document reports that run each operator on the full `documents` table of a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from mastlake.llm.curriculum import (
    mix_sources,
    assign_schedules_round_robin,
    word_count,
)
from mastlake.llm.exact_dedup import find_exact_duplicates
from mastlake.llm.language_model import fit_language_model, score_documents
from mastlake.llm.license_scan import confidence, find_licenses
from mastlake.llm.line_dedup import dedup_lines
from mastlake.llm.near_dedup import fingerprint_to_hex, find_near_duplicates
from mastlake.llm.packing import plan_sequences
from mastlake.llm.secret_scan import PATTERN_KINDS, find_secrets
from mastlake.llm.texts import repartition_if_small
from mastlake.llm.tokens import default_tokenizer_path
from mastlake.llm.toxicity import classify_toxicity
from mastlake.sources.scratch import materialize

NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, one of five deterministic evaluation folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toxicity labels, excluding the test fold."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_in_fold(TOXICITY_TEST_FOLD)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by pattern, all spans, and the weakest credential's log10 guess count."""
    findings = col("findings")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        array_min(findings["log10_guesses"]).alias("min_log10_guesses"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum takes from each document, and their positions in the training order."""
    documents = repartition_if_small(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    document_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    return (
        mix_sources(document_sizes, assign_schedules_round_robin(document_sizes))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
        .orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it is rejected at its language's threshold."""
    return classify_toxicity(
        read_documents(spark, data_dir), load_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        is_in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and position assigned to each document chunk."""
    return plan_sequences(read_documents(spark, data_dir), default_tokenizer_path())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on four of the five folds."""
    documents = read_documents(spark, data_dir)
    is_held_out = is_in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = fit_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, both from phrase matches alone and from all matches."""
    matches = col("matches")
    phrase_matches = F.filter(matches, lambda match: match["form"] == "phrase")

    def format_labels(license_matches: Column) -> Column:
        return array_join(array_sort(array_distinct(license_matches["label"])), ",")

    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        confidence(matches).alias("score"),
    )
