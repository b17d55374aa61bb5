"""Keyed upsert (MERGE semantics) and its audit, each one window over tagged rows.

Keys compare with `=`, so a NULL key part never matches: such target rows stay
and such source rows are inserted. A source key that occurs twice would make
the merge ambiguous and fails the job when the plan runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _all_present(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def require_unique_keys(source: DataFrame, keys: Sequence[str], what: str = "upsert source") -> DataFrame:
    """Pass `source` through, raising at run time if a fully non-NULL key repeats.

    The check is a window over the keys, so any later operator keyed the same
    way reuses its shuffle.
    """
    keys = list(keys)
    complete = _all_present(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    # A filter (unlike a dropped column) cannot be pruned away, so the check always runs.
    ok = F.when(n > 1, F.raise_error(F.lit(f"duplicate key in {what}: {keys}"))).otherwise(F.lit(True))
    checked = source.filter(complete).withColumn("_key_ok", ok).filter(F.col("_key_ok")).drop("_key_ok")
    # Rows with a NULL key part can never match or collide; they skip the window.
    return checked.unionByName(source.filter(~complete))


def keyed_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    check_unique: bool = True,
) -> DataFrame:
    """Result of merging `source` into `target` on `keys`.

    A matched target row is replaced by the source row, except that columns in
    `preserve` keep the target's value; unmatched source rows are inserted;
    target rows matching no source key stay unchanged (repeated ones included).

    Both sides are tagged and unioned, then one window over the keys tells each
    row whether its key has source rows: one shuffle, each side read once, and
    no row is multiplied by repeated keys on the other side. The same window
    fails the job on a repeated source key.
    """
    keys = list(keys)
    preserve = list(preserve)
    cols = source.columns
    tagged = source.select(*cols, F.lit(True).alias("_src")).unionByName(
        target.select(*cols, F.lit(False).alias("_src"))
    )
    complete = _all_present(keys)
    # Rows with a NULL key part never match: they pass straight through and stay
    # out of the window, so they cannot pile up in one group.
    unmatched = tagged.filter(~complete).select(*cols)
    w = Window.partitionBy(*keys)
    marked = tagged.filter(complete).withColumn("_n_source", F.count_if(F.col("_src")).over(w))
    if preserve:
        marked = marked.withColumns(
            {"_n_target": F.count_if(~F.col("_src")).over(w)}
            | {f"_kept_{c}": F.max(F.when(~F.col("_src"), F.col(c))).over(w) for c in preserve}
        )
    if check_unique:
        dup = F.col("_src") & (F.col("_n_source") > 1)
        marked = marked.withColumn(
            "_key_ok", F.when(dup, F.raise_error(F.lit(f"duplicate key in upsert source: {keys}"))).otherwise(True)
        ).filter(F.col("_key_ok"))
    kept = marked.filter(F.col("_src") | (F.col("_n_source") == 0))

    def pick(c: str) -> Column:
        if c in preserve:
            return F.when(F.col("_src") & (F.col("_n_target") > 0), F.col(f"_kept_{c}")).otherwise(F.col(c))
        return F.col(c)

    return kept.select(*[pick(c).alias(c) for c in cols]).unionByName(unmatched)


def upsert_diff(
    stored: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    count_col: str = "transaction_count",
) -> DataFrame:
    """What an upsert of `fresh` into `stored` would do, one row per fresh row and per unmatched stored row.

    NEW: fresh without a stored match; SAME: every matching stored row equals it
    on the `compare` columns (NULL-safe, NaN equal to NaN); CHANGED: otherwise;
    STALE: a stored row whose key no fresh row has. NULL key parts never match.
    `stored_count` of a matched fresh row is the largest matching stored count.
    """
    keys = list(keys)
    compare = list(compare)
    cols = keys + compare
    tagged = fresh.select(*cols, F.lit(True).alias("_fresh")).unionByName(
        stored.select(*cols, F.lit(False).alias("_fresh"))
    )
    complete = _all_present(keys)
    w = Window.partitionBy(*keys)
    same_parts = [F.col(c).eqNullSafe(F.max(F.when(F.col("_fresh"), F.col(c))).over(w)) for c in compare]
    same_as_fresh = same_parts[0]
    for part in same_parts[1:]:
        same_as_fresh = same_as_fresh & part
    marked = tagged.filter(complete).withColumns(
        {
            "_n_fresh": F.count_if(F.col("_fresh")).over(w),
            "_n_stored": F.count_if(~F.col("_fresh")).over(w),
            "_stored_differs": F.count_if(~F.col("_fresh") & ~same_as_fresh).over(w),
            "_stored_count": F.max(F.when(~F.col("_fresh"), F.col(count_col))).over(w),
        }
    )
    matched = F.col("_n_stored") > 0
    fresh_rows = marked.filter("_fresh").select(
        *keys,
        F.when(~matched, F.lit("NEW"))
        .when(F.col("_stored_differs") == 0, F.lit("SAME"))
        .otherwise(F.lit("CHANGED"))
        .alias("change"),
        F.when(matched, F.col("_stored_count")).alias("stored_count"),
        F.col(count_col).alias("fresh_count"),
    )
    stale = marked.filter(~F.col("_fresh") & (F.col("_n_fresh") == 0)).select(
        *keys, F.lit("STALE").alias("change"), F.col(count_col).alias("stored_count"),
        F.lit(None).cast("bigint").alias("fresh_count"),
    )
    # Rows with a NULL key part never match and skip the window.
    loose = tagged.filter(~complete).select(
        *keys,
        F.when(F.col("_fresh"), F.lit("NEW")).otherwise(F.lit("STALE")).alias("change"),
        F.when(~F.col("_fresh"), F.col(count_col)).alias("stored_count"),
        F.when(F.col("_fresh"), F.col(count_col)).alias("fresh_count"),
    )
    return fresh_rows.unionByName(stale).unionByName(loose)
