from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tablewatch.logs.control import ControlLog
from tablewatch.settings import AS_OF
from tablewatch.validation import layers
from tests.support import create_df, rows_of

DAY = AS_OF.date()


def create_amounts_df(spark, *amounts):
    return create_df(
        spark,
        "amount decimal(18,3), name string",
        *[(amount and Decimal(amount), "x") for amount in amounts]
    )


def test_stored_layer_counts_are_reconciled_and_logged_with_run_id(spark, warehouse):
    counts = layers.compute_stored_layer_counts(
        *[{"t": spark.range(num_rows)}.get for num_rows in (3, 3, 0)], ["t"]
    )
    assert rows_of(layers.log_layer_counts(warehouse, counts, "run", AS_OF)) == [
        ("t", 3, 3, 0, True, False, AS_OF)
    ]
    assert rows_of(ControlLog(warehouse, "medallion").read(), "run_id") == [("run",)]
