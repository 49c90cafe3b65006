"""Seeded exact-size sampling and random ordering.

Each row gets a distinct seeded hash of its unique integer id. The hashes are uniformly distributed, so their
leading bits split the table into balanced buckets regardless of the data, and the bucket counts are enough to
locate the hash at any rank without a global sort.
"""

import bisect
import itertools
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    when,
)

from tallyproof.functions.draws import seeded_hash
from tallyproof.functions.logic import first_matching_label
from tallyproof.session import get_shuffle_partitions

_MIN_BUCKET_BITS = 9
_MAX_BUCKET_BITS = 17


class _HashHistogram:
    """A histogram of a table's seeded row hashes, with at most 2**17 buckets per purpose.

    With multiple purposes, each row is counted once per purpose, and all ranks of one purpose precede the next's.
    """

    def __init__(self, df: DataFrame, row_id: str, seed: int, *purposes: str):
        bits = min(
            max(
                get_shuffle_partitions(df.sparkSession).bit_length() + 3,
                _MIN_BUCKET_BITS,
            ),
            _MAX_BUCKET_BITS,
        )
        hashes = [seeded_hash(col(row_id), seed, purpose) for purpose in purposes]
        self.number, bucket_offset = hashes[0], lit(0)
        if len(hashes) > 1:
            df = df.select(posexplode(array(*hashes)).alias("_purpose", "_number"))
            self.number = col("_number")
            bucket_offset = shiftleft("_purpose", bits)
        self.rows = df
        self.bucket = bucket_offset + shiftright(self.number, 64 - bits)
        counts = sorted(df.groupBy(self.bucket).count().collect())
        self.buckets = [bucket for bucket, _ in counts]
        *self.rows_before, self.row_count = itertools.accumulate(
            (count for _, count in counts), initial=0
        )

    def ranked(self, output_col: str) -> DataFrame:
        """Return the rows with their 1-based global rank by hash in ``output_col``."""
        offsets = pa.table(
            {
                "_bucket": pa.array(self.buckets, pa.int64()),
                "_offset": pa.array(self.rows_before, pa.int64()),
            }
        )
        return (
            self._placed(self.rows)
            .join(broadcast(self.rows.sparkSession.createDataFrame(offsets)), "_bucket")
            .withColumn(output_col, expr("_offset + _place"))
            .drop("_bucket", "_offset", "_place")
        )

    def numbers_at(self, ranks: Sequence[int]) -> list[int]:
        """Return the hash at each rank, sorting only the buckets that contain those ranks."""
        indexes = [bisect.bisect_left(self.rows_before, rank) - 1 for rank in ranks]
        buckets = [self.buckets[index] for index in indexes]
        positions = [
            rank - self.rows_before[index] for rank, index in zip(ranks, indexes)
        ]
        candidates_df = self._placed(
            self.rows.filter(self.bucket.isin(buckets))
        ).filter(col("_place").isin(positions))
        hashes = {
            row[:2]: row[2]
            for row in candidates_df.select("_bucket", "_place", self.number).collect()
        }
        return [hashes[key] for key in zip(buckets, positions)]

    def _placed(self, df: DataFrame) -> DataFrame:
        position = row_number().over(Window.partitionBy("_bucket").orderBy(self.number))
        return df.withColumn("_bucket", self.bucket).withColumn("_place", position)


def assign_cohorts(
    df: DataFrame,
    sizes: Mapping[str, int | Fraction],
    row_id: str,
    seed: int,
    *,
    among: Column | None = None,
    purpose: str = "cohort",
) -> Column:
    """Return an expression that assigns rows to disjoint, uniformly random cohorts; null for unassigned rows.

    Each size is a row count, or a fraction of the rows matching ``among``, rounded down.
    Computing the cohorts' hash thresholds takes two narrow scans. Applying the expression needs no shuffle.
    """
    return assign_cohorts_by_purpose(df, {purpose: sizes}, row_id, seed, among).cohorts[
        purpose
    ]


class CohortAssignments(NamedTuple):
    """The eligible row count, plus the cohort sizes and assignment expression for each purpose."""

    row_count: int
    sizes: dict[str, dict[str, int]]
    cohorts: dict[str, Column]


def assign_cohorts_by_purpose(
    df: DataFrame,
    sizes_by_purpose: Mapping[str, Mapping[str, int | Fraction]],
    row_id: str,
    seed: int,
    among: Column | None = None,
) -> CohortAssignments:
    """Like :func:`assign_cohorts`, but for multiple independent purposes that share the same two scans."""
    among = lit(True) if among is None else among
    histogram = _HashHistogram(df.filter(among), row_id, seed, *sizes_by_purpose)
    assignments = CohortAssignments(
        histogram.row_count // len(sizes_by_purpose), {}, {}
    )
    end_ranks = {}
    for index, (purpose, sizes) in enumerate(sizes_by_purpose.items()):
        counts = assignments.sizes[purpose] = {
            name: (
                math.floor(size * assignments.row_count)
                if isinstance(size, Fraction)
                else size
            )
            for name, size in sizes.items()
        }
        if (
            min(counts.values(), default=0) < 0
            or sum(counts.values()) > assignments.row_count
        ):
            raise ValueError(f"Cannot draw {counts} from {assignments.row_count} rows")
        ends = zip(counts, itertools.accumulate(counts.values()))
        end_ranks |= {
            (purpose, name): index * assignments.row_count + end
            for name, end in ends
            if counts[name]
        }
    thresholds = dict(zip(end_ranks, histogram.numbers_at(list(end_ranks.values()))))
    for purpose in sizes_by_purpose:
        cohort_thresholds = {
            name: threshold
            for (cohort_purpose, name), threshold in thresholds.items()
            if cohort_purpose == purpose
        }
        row_hash = seeded_hash(col(row_id), seed, purpose)
        assignments.cohorts[purpose] = when(
            among,
            first_matching_label(
                {
                    name: row_hash <= threshold
                    for name, threshold in cohort_thresholds.items()
                }
            ),
        )
    return assignments


def sample_exact(df: DataFrame, size: int, row_id: str, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    if size < 1:
        raise ValueError("A sample needs at least one row")
    histogram = _HashHistogram(df, row_id, seed, "sample")
    if histogram.row_count <= size:
        return df
    return df.filter(histogram.number <= histogram.numbers_at([size])[0])


def shuffle(
    df: DataFrame, row_id: str, seed: int, output_col: str = "shuffle_no"
) -> DataFrame:
    """Add each row's 1-based position in a uniformly random permutation."""
    return _HashHistogram(df, row_id, seed, "shuffle").ranked(output_col)


def sort_by_seeded_hash(df: DataFrame, row_id: str, seed: int) -> DataFrame:
    """Sort the rows into the order assigned by :func:`shuffle`.

    Uniform hashes split evenly into fixed ranges, which avoids the scan ``orderBy`` needs to find range boundaries.
    """
    row_hash = seeded_hash(col(row_id), seed, "shuffle")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = shiftright(
        (shiftright(row_hash, 32) + 2**31) * num_partitions, 32
    ).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        row_hash
    )
