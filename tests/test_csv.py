"""CSV transaction files: fixed schema, header, empty fields, quoting and first-N rows."""

import math

from payrisk.plans.intake import csv_batch_load
from payrisk.sources.files import read_transaction_csv
from payrisk.sources.tables import session_conf

HEADER = ("transaction_id,account_id,iban,counterparty_iban,amount_gbp,currency,transaction_type,"
          "merchant_category,country_code,event_timestamp,device_id,ip_country,is_international,"
          "enqueued_time,sequence_number")

# Made-up rows: an empty field, a quoted comma, a quoted empty string, NaN, and a line break in a quoted field.
LINES = [
    "TXN-1,ACC-1,GB00A,,49.99,GBP,CARD,GROCERY,GB,2024-01-15T10:00:00.000000Z,DEV-1,GB,false,"
    "2024-01-15T10:00:01.000000Z,1",
    'TXN-2,ACC-2,"",GB00B,NaN,GBP,FPS,"A, B",GB,2024-01-15T10:30:00.500000Z,,GB,true,'
    "2024-01-15T10:30:02.000000Z,2",
    'TXN-3,ACC-3,GB00C,GB00D,10000,GBP,BACS,"two\nlines",kp,2024-01-15T11:00:00Z,DEV-3,,,'
    "2024-01-15T11:00:03Z,3",
]


def test_csv_load(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(HEADER + "\r\n" + "\r\n".join(LINES) + "\r\n", encoding="utf-8")
    rows = {r["transaction_id"]: r for r in read_transaction_csv(spark, str(path)).collect()}
    assert len(rows) == 3
    assert rows["TXN-1"]["counterparty_iban"] is None
    assert rows["TXN-2"]["iban"] is None and rows["TXN-2"]["device_id"] is None
    assert math.isnan(rows["TXN-2"]["amount_gbp"]) and rows["TXN-2"]["merchant_category"] == "A, B"
    assert rows["TXN-3"]["merchant_category"] == "two\nlines" and rows["TXN-3"]["country_code"] == "kp"
    assert rows["TXN-3"]["is_international"] is None and rows["TXN-3"]["sequence_number"] == 3
    assert rows["TXN-2"]["event_timestamp"].microsecond == 500000
    first = read_transaction_csv(spark, str(path), max_rows=2).collect()
    assert [r["transaction_id"] for r in first] == ["TXN-1", "TXN-2"]


def test_large_file_without_line_breaks_is_shared_by_tasks(spark, tmp_path):
    path = tmp_path / "feed.csv"
    rows = [f'TXN-{n},ACC-1,,"GB, {n}",{n},GBP,CARD,GROCERY,GB,2024-01-15T10:00:00Z,,GB,false,2024-01-15T10:00:01Z,{n}' for n in range(3000)]
    path.write_text("\n".join([HEADER, *rows]) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        shared = read_transaction_csv(spark, str(path), line_breaks=False)
        assert shared.rdd.getNumPartitions() > 3 and read_transaction_csv(spark, str(path)).rdd.getNumPartitions() == 1
        assert sorted(tuple(r) for r in shared.select("sequence_number", "counterparty_iban").collect()) == [(n, f"GB, {n}") for n in range(3000)]
        first = read_transaction_csv(spark, str(path), max_rows=1500, line_breaks=False).collect()
        assert [r.sequence_number for r in first] == list(range(1500))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_load_finds_out_whether_tasks_can_share_a_file(spark, tmp_path):
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    rows = [f'TXN-{n},ACC-1,,"GB ""{n}""",{n},GBP,CARD,GROCERY,GB,2024-01-15T10:00:00Z,,GB,false,2024-01-15T10:00:01Z,{n}' for n in range(3000)]
    plain.write_text("\n".join([HEADER, *rows]) + "\n", encoding="utf-8")
    broken.write_text("\n".join([HEADER, *rows, LINES[2]]) + "\n", encoding="utf-8")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        shared, alone = csv_batch_load(spark, str(plain)), csv_batch_load(spark, str(broken))
        assert shared.rdd.getNumPartitions() > 3 and alone.rdd.getNumPartitions() == 1
        assert shared.count() == 3000 and alone.count() == 3001
