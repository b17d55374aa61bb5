"""Erasure of customers from raw tables, on made-up messages."""

import datetime as dt

from payrisk.plans.privacy import envelopes_naming, erase_subjects
from payrisk.schema import ENVELOPE_SCHEMA
from payrisk.streaming.ingest import bronze_rows, dead_letter_rows

T0 = dt.datetime(2024, 1, 15, 23, 59, tzinfo=dt.timezone.utc)


def test_envelopes_that_name_a_customer_go(spark, tmp_path):
    bodies = {
        1: (b'{"account_id": "ACC-1"}', True),
        2: (b'{"account_id": "ACC-12", "iban": "xACC-1"}', False),
        3: (b"\xff\xc3ACC-1\xe2 broken", True),
        4: (b'{"account_id": "acc-1"}', False),
        5: (b"", False),
        6: (b'{"counterparty_iban":"GB11BANK22"}', True),
    }
    rows = [(n, T0 + dt.timedelta(minutes=n), str(n), None, "p", body) for n, (body, _) in bodies.items()]
    rows += [(7, T0, "7", "ACC-1", None, b"{}"), (8, T0, "8", "ACC_9", None, b"{}"), (9, T0, "9", "", None, b"{}"), rows[0], rows[1]]
    envelopes = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    names = spark.createDataFrame([(x,) for x in ("ACC-1", "ACC-1", "GB11BANK22", "ACC_9", "", None)], "identifier string")
    bronze = bronze_rows(envelopes)
    erase_subjects(bronze, dead_letter_rows(envelopes), names, str(tmp_path))
    rest = spark.read.schema(bronze.schema).parquet(f"{tmp_path}/bronze")
    assert sorted(r.sequence_number for r in rest.collect()) == [2, 2, 4, 5, 9]
    assert sorted(map(tuple, rest.collect())) == sorted(tuple(r) for r in bronze.collect() if r.sequence_number in (2, 4, 5, 9))
    letters = spark.read.parquet(f"{tmp_path}/dead_letter")
    assert sorted(r.sequence_number for r in letters.collect()) == [2, 2, 4, 5, 9]
    assert envelopes_naming(rest, names).count() == 0
