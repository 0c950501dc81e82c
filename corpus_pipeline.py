"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `run` materializes
each result as Parquet on shared storage, so losing an executor recomputes at most part of one stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from mastlake.llm.curriculum import assign_schedules_round_robin, build_training_order
from mastlake.llm.exact_dedup import drop_exact_duplicates
from mastlake.llm.near_dedup import drop_near_duplicates
from mastlake.llm.packing import plan_sequences
from mastlake.llm.queries import read_documents, load_training_labels
from mastlake.llm.tokens import default_tokenizer_path
from mastlake.llm.toxicity import drop_toxic
from mastlake.session import build_session
from mastlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the dataset's labels. No-op if there are no labels."""
    return drop_toxic(docs, load_training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows according to the curriculum, in training order. Rows may repeat; those without words are dropped."""
    return build_training_order(docs, assign_schedules_round_robin(docs)).select(
        "document.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences, preserving storage order."""
    file_name = input_file_name()
    sort_key = struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    return plan_sequences(docs, default_tokenizer_path(), sort_key)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's `documents` table and return one row per packed chunk."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.dataset).write.parquet(options.output)


if __name__ == "__main__":
    main()
