import pytest


@pytest.fixture
def scattered(settings, many_partitions, no_broadcasts):
    """Spread a small input across many partitions and Arrow batches to simulate a large one."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
