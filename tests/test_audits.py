"""Reconciliation reads the load date from either ledger path layout."""

from decimal import Decimal

from civicstar import schemas
from civicstar.plans import audits
from tests.builders import request, rows_df


def test_reconciliation_reads_both_path_layouts(spark):
    rows = rows_df(spark, [request(1, 1, "Crack", "2023-01-01 00:00:00", 1, None,
                                   load_date="20240102", source_year=2023)])
    ledger = spark.createDataFrame([
        (None, None, None, 2023, 1000, 1, Decimal(0),
         "lake/load_date=20240102/source_year=2023/run_id=abc"),
        (None, None, None, 2022, 1000, 4, Decimal(0),
         "data/pq/20230601/requests_2022_20230601.parquet"),
    ], schemas.LEDGER_SCHEMA)
    got = sorted(tuple(r) for r in audits.load_reconciliation(rows, ledger).collect())
    assert got == [("20230601", 2022, 0, 4, -4), ("20240102", 2023, 1, 1, 0)]
