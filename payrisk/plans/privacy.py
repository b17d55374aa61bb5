"""Jobs on personal data: changing the salt of stored hashes, and erasing customers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.hashing import rehash_dictionary, rekey
from payrisk.operators.sar import refresh_sar_queue
from payrisk.plans import common
from payrisk.plans.streams import run_ingest_job
from payrisk.schema import PII_FIELDS, SAR_QUEUE_COLUMNS
from payrisk.sources.tables import new_run_dir, read_table, session_conf
from payrisk.streaming.ingest import read_bronze, read_dead_letter

HASH_COLUMNS = [f"{c}_hash" for c in PII_FIELDS]


def rotate_salt(
    silver: DataFrame, queue: DataFrame, envelopes_decoded: DataFrame, old_salt: str, new_salt: str, output_dir: str
) -> None:
    """Write silver and the SAR queue with hashes under the new salt to a new folder.

    Neither table holds raw values. Those come from bronze: a hash whose value occurs there, in any of the three
    personal fields and in valid and rejected envelopes alike, gets its new one; others stay and are counted in
    `stale_hashes`. The queue keeps its statuses and trigger times.
    """
    dictionary = rehash_dictionary(envelopes_decoded.select(*PII_FIELDS), old_salt, new_salt)
    with session_conf(silver.sparkSession):
        rekey(silver, dictionary, HASH_COLUMNS).write.parquet(f"{output_dir}/silver")
        rekey(queue, dictionary, HASH_COLUMNS[1:]).select(*SAR_QUEUE_COLUMNS).write.parquet(f"{output_dir}/sar_queue")


def salt_rotation(
    spark: SparkSession,
    base_dir: str,
    old_salt: str = common.DEFAULT_SALT,
    new_salt: str = "test-salt-2",
    output_dir: str | None = None,
) -> DataFrame:
    """Hashes of silver after a change of the salt, and how many of each row could not be changed."""
    out = output_dir or new_run_dir(spark, "salt-rotation")
    # Both tables come from silver, which is kept so that payments are de-duplicated once.
    silver = common.silver(spark, base_dir, old_salt).persist(StorageLevel.DISK_ONLY)
    try:
        queue = refresh_sar_queue(silver, read_table(spark, base_dir, "sar_decisions"))
        rotate_salt(silver, queue, common.decoded(spark, base_dir), old_salt, new_salt, out)
    finally:
        silver.unpersist()
    return spark.read.parquet(f"{out}/silver").select("transaction_id", *HASH_COLUMNS, "stale_hashes")


def envelopes_naming(envelopes: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Sequence numbers of the envelopes that hold one of the `identifiers` (column `identifier`).

    An identifier must equal the partition key or a whole word of the body: a longest run of ASCII letters, digits
    and hyphens. The body is read byte by byte, so broken JSON and broken text are searched too. Words that
    nearly all bodies have meet at most one identifier each, and adaptive joins split them over tasks.
    """
    words = F.regexp_extract_all(F.decode("body", "ISO-8859-1"), F.lit("([A-Za-z0-9-]+)"), 1)
    names = F.array_distinct(F.concat(F.array("partition_key"), F.coalesce(words, F.array().cast("array<string>"))))
    named = envelopes.select("sequence_number", F.explode(names).alias("identifier"))
    wanted = identifiers.filter("identifier <> ''").select("identifier").distinct()
    return named.join(wanted, "identifier", "left_semi").select("sequence_number").distinct()


def erase_subjects(bronze: DataFrame, dead_letter: DataFrame, identifiers: DataFrame, output_dir: str) -> None:
    """Write bronze and the dead letters without the envelopes that name a customer to a new folder.

    Both tables are rewritten, as they alone hold raw personal data. Silver and gold hold hashes and stay.
    """
    spark = bronze.sparkSession
    with session_conf(spark):
        envelopes_naming(bronze, identifiers).write.parquet(f"{output_dir}/erased")
        erased = spark.read.parquet(f"{output_dir}/erased")
        for name, rows, partition in (("bronze", bronze, "ingest_date"), ("dead_letter", dead_letter, "failure_category")):
            rest = rows.join(erased, "sequence_number", "left_anti").select(*rows.columns)
            rest.write.partitionBy(partition).parquet(f"{output_dir}/{name}")


def subject_erasure(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bronze after the customers with closed accounts have been erased from it and from the dead letters."""
    out = output_dir or new_run_dir(spark, "subject-erasure")
    layout = run_ingest_job(spark, base_dir)
    closed = read_table(spark, base_dir, "accounts").filter("account_status = 'CLOSED'")
    identifiers = closed.select(F.explode(F.array("account_id", F.replace("iban", F.lit(" "), F.lit("")))).alias("identifier"))
    bronze = read_bronze(spark, layout)
    erase_subjects(bronze, read_dead_letter(spark, layout), identifiers, out)
    return spark.read.schema(bronze.schema).parquet(f"{out}/bronze")
