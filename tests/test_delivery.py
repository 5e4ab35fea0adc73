import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewatch.logs.control import ControlLog
from tablewatch.settings import AS_OF
from tablewatch.validation.jobs import delivery_gate
from tests.support import rows_of

TABLES = ["altered", "broken", "doubled", "missing", "whole"]


@pytest.fixture
def day_folder(tmp_path):
    snapshot_dir = tmp_path / "bronze" / "20251218"
    snapshot_dir.mkdir(parents=True)
    for name in TABLES:
        pq.write_table(pa.table({"amount": [1, 2]}), tmp_path / f"{name}.parquet")
    for name, amounts in {
        "altered": [1, 5],
        "doubled": [1, 2, 1, 2],
        "whole": [2, 1],
    }.items():
        pq.write_table(pa.table({"amount": amounts}), snapshot_dir / f"{name}.parquet")
    # Write an intentionally corrupt Parquet file.
    (snapshot_dir / "broken.parquet").write_text("not Parquet")
    return snapshot_dir


@pytest.fixture
def gate(spark, tmp_path, day_folder, warehouse):
    paths = {"bronze_dir": str(day_folder.parent), "warehouse_dir": warehouse.root}
    return lambda **options: delivery_gate(
        spark, str(tmp_path), as_of=AS_OF, **paths, **options
    )


def test_complete_delivery_passes_and_missing_delivery_fails(gate):
    assert rows_of(gate(tables=["whole"]), "status", "source_sum", "run_passed") == [
        ("Pass", None, True)
    ]
    missing_delivery_df = gate(tables=["whole"], snapshot_date="20251217", strict=False)
    assert rows_of(missing_delivery_df, "delivered", "status", "run_passed") == [
        (False, "Error", False)
    ]
