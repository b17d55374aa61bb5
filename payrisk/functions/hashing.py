"""Salted SHA-256 pseudonymisation of personal fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.schema import PII_FIELDS


def salted_sha256(c: Column | str, salt: str) -> Column:
    """64 lower-case hex digits of SHA-256 over the value's UTF-8 bytes followed by the salt.

    NULL stays NULL. One salt for every field keeps hashed IBANs joinable to each other.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(F.concat(col, F.lit(salt)), 256)


def hash_pii(df: DataFrame, salt: str, columns: Iterable[str] = PII_FIELDS) -> DataFrame:
    """Replace each personal column `c` by `c_hash`, in place of the original column."""
    columns = list(columns)
    exprs = []
    for name in df.columns:
        if name in columns:
            exprs.append(salted_sha256(name, salt).alias(f"{name}_hash"))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def rehash_dictionary(raw_values: DataFrame, old_salt: str, new_salt: str) -> DataFrame:
    """`old_hash` and `new_hash` of every distinct value in any column of `raw_values`."""
    values = raw_values.select(F.explode(F.array(*raw_values.columns)).alias("value")).filter("value IS NOT NULL").distinct()
    return values.select(salted_sha256("value", old_salt).alias("old_hash"), salted_sha256("value", new_salt).alias("new_hash"))


def _packed(c: Column) -> Column:
    """The 32 bytes that 64 lower-case hex digits stand for; NULL for any other text."""
    return F.when(c.rlike("^[0-9a-f]{64}$"), F.unhex(c))


def rekey(df: DataFrame, dictionary: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace hashes that the dictionary knows; `stale_hashes` counts those of a row that it doesn't.

    Hashes stay equal or different as they were, whichever of the columns they are in. A value with a third of
    all rows is split by adaptive skew handling, as only the other side's rows are needed whole.

    Each column takes a join that shuffles whole rows, and most of a row are its hashes, which don't compress. They
    travel as bytes, half as long as their digits. Text that is no hash travels beside them and stays as it is.
    """
    columns, order = list(columns), df.columns
    known = dictionary.select(_packed(F.col("old_hash")).alias("_old"), _packed(F.col("new_hash")).alias("_new"))
    packed = {f"_other_{c}": F.when(_packed(F.col(c)).isNull(), F.col(c)) for c in columns}
    df = df.withColumns(packed | {c: _packed(F.col(c)) for c in columns})
    stale = F.lit(0)
    for column in columns:
        df = df.join(known.withColumnRenamed("_old", column), column, "left")
        is_stale = F.coalesce(column, F.encode(f"_other_{column}", "UTF-8")).isNotNull() & F.col("_new").isNull()
        df = df.withColumns({f"_stale_{column}": is_stale.cast("int"), column: F.coalesce("_new", column)}).drop("_new")
        stale = stale + F.col(f"_stale_{column}")
    texts = {c: F.coalesce(F.lower(F.hex(c)), f"_other_{c}") for c in columns}
    return df.select(*[texts[c].alias(c) if c in texts else F.col(f"`{c}`") for c in order], stale.alias("stale_hashes"))
