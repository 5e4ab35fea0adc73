import pytest

from tests.llm.support import create_df, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with extra columns whose names collide with those the operators use."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_clashing_columns(create_df(spark, make_edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark):
    return create_df(spark, [])


@pytest.fixture
def spread_out(configure):
    """Disable partition coalescing and auto-broadcast joins so small tables shuffle across tasks like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
