import pyarrow.parquet as pq
import pytest

from mastlake.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple]:
    """Rows of the documents table in `corpus_dir`, as (doc_id, text, lang, source) tuples."""
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def odd() -> list[tuple]:
    return make_edge_case_rows()


@pytest.fixture
def odd_documents(spark, odd):
    return with_conflicting_columns(spark, odd)


@pytest.fixture
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins so that joins use the same strategy as on a large corpus."""
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
