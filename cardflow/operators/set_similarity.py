"""Exact Jaccard set similarity join that avoids comparing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from cardflow.operators.keyed import lookup_join
from cardflow.operators.timelines import SlicedWindow, sum_before, sum_overall
from cardflow.sources.scratch import materialize

_PAIR_COLUMNS = ["small_id", "large_id", "small_size", "large_size"]
# Members that appear in more than this many sets are high-frequency (`widespread`).
_WIDESPREAD_SETS = 200


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`.

    Uses prefix filtering with a count filter (Chaudhuri et al., 2006; Wang et al., 2012). Members
    are ranked within each set by descending frequency. Two sets that must share n members share at
    least n - h outside the first h of either, for any h < n. Candidate generation can therefore
    skip high-frequency members, which would cause a near cross join. Only sets of comparable size
    are joined, and the few pairs that pass the count filter are verified. No pair is missed.

    Args:
        members: Distinct rows of `set` and `member`.
        min_size: Minimum set size. Smaller sets are excluded.

    Returns:
        `set_a` and `set_b`, in ascending order, with their overlap, `shared`, and `similarity`.
    """
    set_sizes = (
        members.groupBy("set")
        .agg(count("*").alias("size"))
        .where(col("size") >= min_size)
    )
    sets = materialize(
        set_sizes.withColumn("id", monotonically_increasing_id()), "sets"
    )
    ranked = _rank_members_by_frequency(
        lookup_join(members, sets, "set", "inner").drop("set")
    )

    def select_members(side: str) -> DataFrame:
        return ranked.select(col("id").alias(f"{side}_id"), "member")

    def select_set_names(side: str) -> DataFrame:
        return sets.select(col("id").alias(f"{side}_id"), col("set").alias(side))

    overlap = col("shared")
    union_size = col("small_size") + col("large_size") - overlap
    return (
        _generate_candidate_pairs(ranked, threshold, min_size)
        .join(select_members("small"), "small_id")
        .join(select_members("large"), ["large_id", "member"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
        .where(overlap * threshold.denominator >= union_size * threshold.numerator)
        .join(select_set_names("small"), "small_id")
        .join(select_set_names("large"), "large_id")
        .select(
            least("small", "large").alias("set_a"),
            greatest("small", "large").alias("set_b"),
            overlap,
            (overlap / union_size).alias("similarity"),
        )
    )


def _rank_members_by_frequency(members: DataFrame) -> DataFrame:
    """Add a zero-based `rank` by descending frequency and each set's `widespread` member count."""
    frequencies = members.groupBy("member").agg((-count("*")).alias("negated_spread"))
    members_with_frequency = materialize(
        lookup_join(members, frequencies, "member"), "set-members"
    )
    is_widespread = (-col("negated_spread") > _WIDESPREAD_SETS).cast("int")
    ranked = SlicedWindow.of(
        members_with_frequency, ["id"], ["negated_spread", "member"]
    ).scan(
        members_with_frequency,
        rank=sum_before(lit(1)),
        widespread=sum_overall(is_widespread),
    )
    return materialize(ranked, "ranked-members")


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    dividend = value * factor.numerator + factor.denominator - 1
    return call_function("div", dividend, lit(factor.denominator))


def _min_overlap(size_a: Column, size_b: Column, threshold: Fraction) -> Column:
    return _ceil_multiply(size_a + size_b, threshold / (1 + threshold))


def _num_skipped_members(min_overlap: Column, widespread: Column) -> Column:
    """Return `widespread`, clamped between half of `min_overlap` and `min_overlap - 1`."""
    return greatest(shiftright(min_overlap, 1), least(min_overlap - 1, widespread))


def _meetings(ranked: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Return one row per non-skipped member shared by two sets of comparable size.

    For high-frequency members that can't be skipped, the join is salted to reduce skew: their
    sets are hashed into blocks.
    """

    def build_join_side(
        side: str, min_partner_size: Column, size_class: Column
    ) -> DataFrame:
        num_skipped = _num_skipped_members(
            _min_overlap(size, min_partner_size, threshold), col("widespread")
        )
        renames = {
            column: f"{side}_{column}"
            for column in ("id", "size", "rank", "widespread")
        }
        prefix_members = ranked.where(col("rank") >= num_skipped).withColumn(
            "size_class", size_class
        )
        return prefix_members.withColumnsRenamed(renames)

    size = col("size")
    join_keys = ["member", "size_class"]
    min_partner_size = greatest(_ceil_multiply(size, threshold), lit(min_size))
    partner_size_classes = explode(
        sequence(length(F.bin(min_partner_size)), length(F.bin(size)))
    )
    salt = pmod(xxhash64("small_id"), ceil(-col("negated_spread") / _WIDESPREAD_SETS))
    small_df = build_join_side("small", size, length(F.bin(size))).withColumn(
        "block", salt
    )
    blocks = small_df.select(*join_keys, "block").distinct()
    large_df = (
        build_join_side("large", min_partner_size, partner_size_classes)
        .drop("negated_spread")
        .join(blocks, join_keys)
    )
    return small_df.join(large_df, [*join_keys, "block"])


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    small_size = col("small_size")
    large_size = col("large_size")
    min_overlap = _min_overlap(small_size, large_size, threshold)
    return (
        _meetings(ranked, threshold, min_size)
        .where(
            (small_size < large_size)
            | ((small_size == large_size) & (col("small_id") < col("large_id")))
        )
        .where(small_size >= _ceil_multiply(large_size, threshold))
        .withColumn(
            "skipped",
            _num_skipped_members(
                min_overlap, greatest("small_widespread", "large_widespread")
            ),
        )
        .where(least("small_rank", "large_rank") >= col("skipped"))
        .groupBy(*_PAIR_COLUMNS, "skipped")
        .count()
        .where(col("count") >= min_overlap - col("skipped"))
        .select(*_PAIR_COLUMNS)
    )
