"""Updates and upserts by key, implemented as joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from cardsieve.functions.columns import Names, as_names
from cardsieve.operators.joins import lookup_join


def apply_updates(
    target: DataFrame, updates: DataFrame, keys: Names, sequence_by: Sequence[str] = ()
) -> DataFrame:
    """Update matching target rows with the non-key columns of ``updates``, including null values.

    No rows are inserted or deleted. ``updates`` must have one row per key. With ``sequence_by``, an update applies
    only if those columns, compared in order, are >= those of the target row, so stale updates are ignored.
    """
    keys = as_names(keys)
    value_columns = [name for name in updates.columns if name not in keys]
    unknown_columns = sorted(set(value_columns) - set(target.columns))
    if unknown_columns:
        raise ValueError(f"the target has no columns {', '.join(unknown_columns)}")
    update = col("_update")
    should_update = update.isNotNull()
    if sequence_by:
        should_update &= struct(
            *[update[name].alias(name) for name in sequence_by]
        ) >= struct(*sequence_by)
    joined = lookup_join(
        target, updates.select(*keys, struct(*value_columns).alias("_update")), keys
    )
    updated_columns = {
        name: when(should_update, update[name]).otherwise(col(name))
        for name in value_columns
    }
    return joined.withColumns(updated_columns).select(*target.columns)


def upsert(
    target: DataFrame, source: DataFrame, keys: Names, outcome: str | None = None
) -> DataFrame:
    """Merge ``source`` into ``target``, replacing rows with matching keys and inserting the rest.

    Keys must be unique on both sides. ``outcome`` names an output column set to 'inserted', 'updated' or 'kept'.
    """
    keys = as_names(keys)
    value_columns = [name for name in target.columns if name not in (*keys, outcome)]
    target_schema = {name: dtype for name, dtype in target.dtypes if name != outcome}
    source_schema = {name: dtype for name, dtype in source.dtypes if name != outcome}
    if source_schema != target_schema:
        raise ValueError(
            f"the new rows have columns {source_schema}, but the table has {target_schema}"
        )
    joined = target.select(*keys, struct(*value_columns).alias("_old")).join(
        source.select(*keys, struct(*value_columns).alias("_new")), keys, "full"
    )
    merged = joined.withColumn("_row", coalesce("_new", "_old")).select("*", "_row.*")
    if outcome is None:
        return merged.select(*target_schema)
    merge_action = expr(
        "CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'kept' ELSE 'updated' END"
    )
    return merged.select(*target_schema, merge_action.alias(outcome))
