"""Customer data erasure: anonymise the customers' sales and delete their rows elsewhere."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import with_matched_key
from tillworks.operators.rows import union_all
from tillworks.session import run_concurrently
from tillworks.storage.scratch import briefly_materialised, materialise
from tillworks.storage.tables import Warehouse

_KEY, _ERASED = "customer_id", "_erased"


def erase(
    customers: DataFrame,
    source: Warehouse,
    target: Warehouse,
    table_names: Collection[str],
    anonymised_tables: Collection[str] = ("fact_sales",),
) -> DataFrame:
    """Write the given `source` tables to `target` with these customers erased; return row counts.

    In `anonymised_tables`, their rows are retained with a null id, so totals do not change. The
    two warehouses may be the same. Each table is committed independently and its earlier versions
    are marked for expiry, so rerunning after an interruption completes the job.
    """
    spark = target.spark
    with briefly_materialised(spark, customers.select(_KEY), "erased") as ids_df:

        def erase_from_table(name: str) -> DataFrame:
            flagged_df = with_matched_key(source.read(name), ids_df, _KEY, _ERASED)
            if name in anonymised_tables:
                retained_df = flagged_df.withColumn(
                    _KEY, F.when(F.isnull(_ERASED), F.col(_KEY))
                )
            else:
                retained_df = flagged_df.filter(F.isnull(_ERASED))
            return _summarise_erasure(
                name,
                flagged_df,
                target.table(name).purge(retained_df.drop(_ERASED)).read(),
            )

        return materialise(
            union_all(run_concurrently(spark, erase_from_table, table_names).values()),
            "erasure",
        )


def _summarise_erasure(
    table_name: str, flagged_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    return flagged_df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("rows_before"),
        F.count(_ERASED).alias("rows_affected"),
        F.count_distinct(_ERASED).alias("customers_affected"),
    ).withColumns(
        {
            "rows_after": stored_df.agg(F.count("*")).scalar(),
            "anonymous_rows": stored_df.agg(F.count_if(F.isnull(_KEY))).scalar(),
        }
    )
