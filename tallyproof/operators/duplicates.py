"""Find, compare, resolve and cluster duplicate keys.

Every operator aggregates before the shuffle and joins back only the duplicate keys, so that the rows of a
heavily skewed key never end up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, count, isnan, min_by, struct

from tallyproof.functions.logic import all_of, concat_matching_labels
from tallyproof.functions.text import is_non_empty
from tallyproof.operators.frames import (
    is_floating,
    is_text,
    union_all,
    replace_nan_with_null,
)
from tallyproof.operators.graph import connected_components
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import checkpoint_dataframe


def has_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a condition that is true where no key column is null, NaN or empty."""

    def is_present(key: str) -> Column:
        value = col(key)
        if is_text(df, key):
            return is_non_empty(value)
        return (
            value.isNotNull() & ~isnan(value)
            if is_floating(df, key)
            else value.isNotNull()
        )

    return all_of(is_present(key) for key in keys)


def repeated_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per duplicate key, with ``occurrence_count`` and any extra aggregates. Nulls compare equal."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS occurrence_count"), *agg_exprs)
        .filter("occurrence_count > 1")
    )


def mark_latest(
    df: DataFrame, keys: Sequence[str], time_col: str, row_id: str
) -> DataFrame:
    """Add ``kept_row_id``, the id of the latest row per key, and ``dropped_rows``, the number of rows a row supersedes.

    A null time sorts as oldest, and the highest row id breaks ties. Rows without a key are all kept.
    """
    latest_row_id = F.max(struct(time_col, row_id))[row_id]
    duplicate_keys_df = repeated_keys(
        df.filter(has_key(df, keys)), keys, _latest=latest_row_id
    )
    dedup_cols = {
        "kept_row_id": coalesce("_latest", row_id),
        "dropped_rows": F.expr(f"if(`{row_id}` = _latest, occurrence_count - 1, 0)"),
    }
    return (
        size_aware_join(df, duplicate_keys_df, keys)
        .withColumns(dedup_cols)
        .drop("occurrence_count", "_latest")
    )


def compare_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    amount_col: str,
    row_id: str,
) -> DataFrame:
    """Describe how the rows of each duplicate key differ.

    Returns ``occurrence_count``, ``version_count`` (distinct combinations of the fields), ``differing_fields``
    and ``extra_amount``, the sum of ``amount_col`` over all rows but the first.
    """
    df = replace_nan_with_null(df).filter(has_key(df, keys))
    compare_cols = [name for name in fields if name not in keys]
    duplicates_df = size_aware_join(
        df, repeated_keys(df, keys, _first_row=F.min(row_id)), keys, "inner"
    )
    versions_df = duplicates_df.groupBy(*keys, "occurrence_count", *compare_cols).agg(
        F.expr(f"sum(`{amount_col}`) FILTER (WHERE `{row_id}` <> _first_row) AS _extra")
    )
    diff_conditions = {
        name: F.expr(
            f"min(`{name}`) <> max(`{name}`) OR count(`{name}`) BETWEEN 1 AND count(*) - 1"
        )
        for name in compare_cols
    }
    return versions_df.groupBy(*keys, "occurrence_count").agg(
        F.expr("count(*) AS version_count"),
        concat_matching_labels(diff_conditions).alias("differing_fields"),
        F.expr("coalesce(sum(_extra), 0) AS extra_amount"),
    )


def find_exact_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    source_col: str,
    row_id: str,
) -> DataFrame:
    """Return the rows that match an earlier row on the key and all the fields.

    ``original_source`` is the ``source_col`` of the first such row. Only rows with duplicate keys are compared in full.
    """
    candidates_df = checkpoint_dataframe(
        _with_first_row_id(replace_nan_with_null(df), keys, row_id, "_key_no")
    )
    content_cols = ["_key_no", *fields]
    versions_df = repeated_keys(
        candidates_df,
        content_cols,
        _original=F.min(row_id),
        original_source=min_by(source_col, row_id),
    )
    duplicates_df = size_aware_join(
        candidates_df, versions_df, content_cols, "inner", nulls_match=True
    )
    return duplicates_df.filter(col(row_id) != col("_original")).select(
        *df.columns, "original_source"
    )


def find_relabelled_duplicates(
    df: DataFrame, content_cols: Sequence[str], label_col: str, row_id: str
) -> DataFrame:
    """Return the rows that duplicate an earlier row's content under a different label.

    The original is the lowest-id row with that content. Adds ``original_row_id`` and ``original_label``.
    Rows with a null, NaN or empty label or content column are ignored.
    """
    duplicates_df = checkpoint_dataframe(
        _with_first_row_id(
            df.filter(has_key(df, [label_col])), content_cols, row_id, "original_row_id"
        )
    )
    originals_df = duplicates_df.filter(col(row_id) == col("original_row_id")).select(
        "original_row_id", col(label_col).alias("original_label")
    )
    return size_aware_join(
        duplicates_df, originals_df, ["original_row_id"], "inner"
    ).filter(col(label_col) != col("original_label"))


def cluster_duplicates(
    df: DataFrame, match_keys: Sequence[Sequence[str]], row_id: str, keep: Sequence[str]
) -> DataFrame:
    """Cluster rows that are transitively connected by shared keys, where each entry of ``match_keys`` is one key.

    Returns the rows of clusters of two or more, with ``cluster_id`` (the lowest row id) and ``cluster_size``.
    The graph has one node per duplicate key, identified by its first row id, and an edge wherever a row has two
    such keys. Its size is therefore linear rather than quadratic in the number of duplicates.
    """
    memberships_df = union_all(
        _with_first_row_id(df, keys, row_id, "node") for keys in match_keys
    )
    nodes_df = memberships_df.groupBy(row_id, *keep).agg(
        F.expr("collect_set(node) AS nodes")
    )
    members_df = checkpoint_dataframe(nodes_df.withColumn("node", array_min("nodes")))
    edges_df = members_df.selectExpr("node", "explode(nodes) AS neighbour")
    clustered_df = size_aware_join(
        members_df, connected_components(edges_df), ["node"]
    ).select(row_id, *keep, coalesce("component", "node").alias("cluster_id"))
    cluster_sizes_df = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return size_aware_join(clustered_df, cluster_sizes_df, ["cluster_id"], "inner")


def _with_first_row_id(
    df: DataFrame, keys: Sequence[str], row_id: str, output_col: str
) -> DataFrame:
    """Return the rows with duplicate keys, adding the lowest row id of each key as ``output_col``."""
    keyed_df = df.filter(has_key(df, keys))
    duplicate_keys_df = repeated_keys(
        keyed_df, keys, **{output_col: F.min(row_id)}
    ).drop("occurrence_count")
    return size_aware_join(keyed_df, duplicate_keys_df, keys, "inner")
