"""Row-level diffs between two database snapshots.

Most rows are unchanged between snapshots, so only a 128-bit hash of each row is shuffled. The few rows with unmatched
hashes are then fetched and compared column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from careledger.operators.grouping import count_by, stack_tables
from careledger.operators.lookups import Lookup
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver, resolve_output_folder
from careledger.sources.parallel import map_concurrently
from careledger.sources.schemas import ROW_KEYS, SchemaError

MUTABLE_TABLES = ("encounter", "obs", "patient_identifier", "patient_state")
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
SAME = "same"


def snapshot_diff(
    spark: SparkSession,
    source: Source,
    newer: Source,
    output: str | None = None,
    tables: Sequence[str] = MUTABLE_TABLES,
) -> DataFrame:
    """Report the changes made by data entry and repairs between the ``source`` snapshot and a ``newer`` one.

    Writes each table's :func:`diff_tables` output, which :func:`apply_differences` can use to update an old copy.
    Returns row counts by table, ``change`` type and ``changed_columns``, including unchanged rows.
    """
    old_db = open_database(spark, source, *tables)
    new_db = open_database(spark, old_db.sibling(newer), *tables)
    output_folder = str(resolve_output_folder(new_db, output, "snapshot_diff"))
    with deliver(
        old_db,
        tables,
        output_folder,
        "snapshot_diff",
        [new_db.version(name) for name in tables],
    ) as delivery:

        def write_table_diff(name: str) -> DataFrame:
            return delivery.write(
                name,
                diff_tables(old_db.table(name), new_db.table(name), ROW_KEYS.get(name)),
            )

        table_diffs = map_concurrently(spark, tables, write_table_diff)

    changes = stack_tables(table_diffs, "change", "changed_columns", "n_rows")
    deductions = changes.filter(col("change") != ADDED).select(
        "table_name", (-col("n_rows")).alias("n_rows")
    )
    old_counts = stack_tables(
        {name: count_by(old_db.table(name), [], "n_rows") for name in tables}, "n_rows"
    )
    unchanged = old_counts.unionByName(deductions).withColumns(
        {"change": lit(SAME), "changed_columns": lit("")}
    )
    grouped = changes.unionByName(unchanged).groupBy(
        "table_name", "change", "changed_columns"
    )
    return grouped.agg(F.sum("n_rows").alias("n_rows")).filter(col("n_rows") > 0)


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str | None) -> DataFrame:
    """Return added, removed and changed rows as ``change``, ``changed_columns``, ``n_rows``, ``old`` and ``new``.

    Rows are matched by ``key``. Without a key, the tables are compared as multisets and ``n_rows`` is the difference
    in occurrence counts. All columns are compared exactly; null equals null, and NaN equals NaN.
    """
    if dict(old_df.dtypes) != dict(new_df.dtypes):
        raise SchemaError(
            f"the snapshots differ in the columns {sorted(set(old_df.dtypes) ^ set(new_df.dtypes))}"
        )
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*old_df.columns, *map(isnull, old_df.columns)]
    hashes = {f"hash_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)}
    hash_cols = [expr.alias(name) for name, expr in hashes.items()]
    rows = stack_tables(
        {"old": old_df, "new": new_df}, struct(*old_df.columns).alias("row"), *hash_cols
    )
    count_delta = F.sum(when(col("table_name") == "new", 1).otherwise(-1)).alias(
        "surplus"
    )
    unmatched = Lookup.of(
        rows.groupBy(*hashes).agg(count_delta).filter("surplus <> 0").drop("surplus"),
        list(hashes),
    )
    diff_rows = unmatched.join_to_few(rows, "left_semi")

    if key is None:
        is_added = col("surplus") > 0
        version_cols = when(~is_added, col("row")).alias("old"), when(
            is_added, col("row")
        ).alias("new")
        pairs = (
            diff_rows.groupBy("row")
            .agg(count_delta)
            .select(F.abs("surplus").alias("n_rows"), *version_cols)
        )
    else:
        versions = {
            side: when(col("table_name") == side, col("row")) for side in ("old", "new")
        }
        version_cols = (
            first(version, ignorenulls=True).alias(side)
            for side, version in versions.items()
        )
        pairs = (
            diff_rows.groupBy(col("row")[key])
            .agg(*version_cols)
            .withColumn("n_rows", lit(1).cast("long"))
        )
    change_type = (
        when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(CHANGED)
    )
    changed_columns = when(
        change_type == CHANGED, _changed_column_names(old_df.columns)
    ).otherwise("")
    return pairs.select(
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
        "n_rows",
        "old",
        "new",
    )


def apply_differences(old_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconstruct the new table by applying the output of :func:`diff_tables` to the old table."""

    def expand_rows(side: str) -> DataFrame:
        copies = explode(array_repeat(lit(True), col("n_rows").cast("int")))
        return (
            changes.filter(isnotnull(side))
            .select(side, copies)
            .select(f"{side}.*")
            .select(*old_df.columns)
        )

    return old_df.exceptAll(expand_rows("old")).unionByName(expand_rows("new"))


def _changed_column_names(columns: Sequence[str]) -> Column:
    old_row, new_row = col("old"), col("new")
    return concat_ws(
        ",",
        *(
            when(~old_row[name].eqNullSafe(new_row[name]), name)
            for name in sorted(columns)
        ),
    )
