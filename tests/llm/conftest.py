import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, with_conflicting_columns
from trailhouse.session import settings


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_corpus(spark, [])


@pytest.fixture
def tiny_batches(spark):
    """Force groups and files to span multiple Arrow batches and partitions, as they would in a large corpus."""
    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    with settings(
        spark, batch_conf | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield
