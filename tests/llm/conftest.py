import pyarrow.parquet as pq
import pytest

from scaletrend.llm import joins
from scaletrend.operators.skew import HOT_ROWS_SETTING
from scaletrend.sources.snapshot import table_path


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    return pq.read_table(table_path(sample_dir, "documents")).to_pylist()


@pytest.fixture
def large_scale_joins(monkeypatch: pytest.MonkeyPatch, spark_settings):
    """Force large-scale join plans on small inputs by disabling broadcasts and lowering the hot key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with spark_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_ROWS_SETTING: "3"}
    ):
        yield
