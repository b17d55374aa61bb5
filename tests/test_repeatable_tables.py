"""Streams over folder tables, and gold jobs that run again and again."""

import csv
from payrisk.schema import FEED_SCHEMA, KPI_KEYS
from payrisk.sources import gold
from payrisk.sources.files import read_transaction_csv

from .test_gold_tables import _rows, _table


def test_csv_with_doubled_quotes(spark, tmp_path):
    names = [f.name for f in FEED_SCHEMA.fields]
    row = {n: "" for n in names} | {"transaction_id": "T1", "merchant_category": 'say "hi", ok', "sequence_number": "7"}
    with open(tmp_path / "feed.csv", "w", newline="") as f:
        writer = csv.DictWriter(f, names)
        writer.writeheader()
        writer.writerow(row)
    got = read_transaction_csv(spark, str(tmp_path / "feed.csv")).first()
    assert (got.merchant_category, got.sequence_number) == ('say "hi", ok', 7)


def test_upsert_after_an_empty_first_write(spark, tmp_path):
    path, staging = str(tmp_path / "kpis"), str(tmp_path / "staging")
    rows = _rows(spark, [(0, "CARD", 1), (1, "", 2)])
    for source in (rows.limit(0), rows, rows, rows):
        gold.upsert_partitioned(spark, source, path, KPI_KEYS, "hour_bucket", staging)
    assert _table(spark, path) == sorted(tuple(r) for r in rows.collect())
    assert not list((tmp_path / "staging").glob("_staging-*"))
