"""Skew-tolerant joins that broadcast a table only when its size is known to fit."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from tillhouse.functions.columns import quoted
from tillhouse.sources.scratch import materialize

SALT_COLUMN = "_salt"

_SALT_COUNT_CAP = 1024
_MAX_BLOOM_FILTER_SLOTS = 1 << 20
_HOT_KEY_SAMPLE_FRACTION = 0.01
_BYTES_PER_COMMON_KEY = 48
_MAX_COMMON_KEYS = 1 << 18


def get_salt_count(spark: SparkSession, per_partition: int = 16) -> int:
    """Return the number of salts needed to spread a hot key evenly over the shuffle partitions."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, min(partitions * per_partition, _SALT_COUNT_CAP))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size is the optimizer's, taken from the files that the table is computed from. After joins
    it is far too high, so materialize a small result first to have it judged by its own files.
    """
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, where null keys are equal as in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    return joined.drop(*right_keys.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled in a salted join:
    rows with hot keys are spread over many tasks, and the matching lookup rows are replicated for
    each salt. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    join = join_matching_nulls if match_nulls else _join_skipping_nulls
    if fits_broadcast(lookup_df):
        return join(df, F.broadcast(lookup_df), keys, how)
    salt_count = _estimate_salts_per_key(df, keys, get_salt_count(df.sparkSession))
    salted = df.withColumn(
        SALT_COLUMN, F.pmod(_deterministic_salt(df, keys), salt_count)
    )
    replicated = lookup_df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join(salted, replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def partial_broadcast_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Perform a left :func:`lookup_join`, optimized for a large input dominated by hot keys.

    If the lookup table is too large to broadcast, its rows for as many hot keys as fit are
    broadcast, and only input rows with other keys are shuffled. Hot keys are found by sampling,
    which affects only how the join is executed, never its result.
    """
    max_keys = min(
        _get_broadcast_threshold(df.sparkSession) // _BYTES_PER_COMMON_KEY,
        _MAX_COMMON_KEYS,
    )
    if (
        max_keys < 1
        or fits_broadcast(lookup_df)
        or _estimate_size_bytes(df) <= _estimate_size_bytes(lookup_df)
    ):
        return lookup_join(df, lookup_df, [key])
    counts = (
        df.select(key).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    hot_keys = counts.orderBy(F.desc("count"), key).limit(max_keys).select(key)
    hot_lookup = materialize(hot_keys.join(lookup_df, key, "left"), "common-keys")
    if not fits_broadcast(hot_lookup):
        return lookup_join(df, lookup_df, [key])
    cold_df = df.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return df.join(F.broadcast(hot_lookup), key).unionByName(
        lookup_join(cold_df, lookup_df, [key])
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``ids``, which should be distinct.

    Ids tend to increase over time and the requested ones tend to be recent, so their range is
    pushed down to the scan, which can then skip most files. A single old id widens that range to
    the whole table, so a Bloom filter is also applied before any shuffle.
    """
    ids = ids.select(key)
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    in_range = df.filter(F.col(key).between(F.lit(min_id), F.lit(max_id)))
    candidates, _ = split_by_match(in_range, ids, key)
    return lookup_join(candidates, ids, [key], "left_semi")


def split_by_match(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match ``lookup_df`` on ``key`` and rows that cannot.

    This keeps the second part out of the shuffle. All rows are in the first part if the key types
    differ, or if the lookup table can be broadcast, since no shuffle is needed then.
    """
    if (
        fits_broadcast(lookup_df)
        or df.select(key).dtypes != lookup_df.select(key).dtypes
    ):
        return df, df.limit(0)
    might_match = bloom_might_contain(lookup_df, key)
    return df.filter(might_match), df.filter(~might_match)


def bloom_might_contain(ids: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that tests whether ``key`` is in ``ids`` without a join.

    False positives are rare and false negatives impossible. The filter grows with the number of
    ids, up to 8 MB.
    """
    num_slots = min(1 + ids.count(), _MAX_BLOOM_FILTER_SLOTS)
    hashed = f"xxhash64({quoted(key)})"
    slot = F.expr(f"int(pmod({hashed}, {num_slots}))")
    mask = F.expr(
        f"shiftleft(1L, int({hashed} >>> 58)) | shiftleft(1L, int({hashed} >>> 52) & 63)"
    )
    empty_slots = ids.sparkSession.range(num_slots).select(
        F.col("id").cast("int"), F.lit(0)
    )
    masks = ids.select(slot.alias("slot"), mask.alias("bits")).union(empty_slots)
    slot_bits = masks.groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = slot_bits.agg(
        F.sort_array(F.collect_list(F.struct("slot", "bits")))["bits"]
    )
    return F.get(bloom_filter.scalar(), slot).bitwiseAND(mask) == mask


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _join_skipping_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _estimate_salts_per_key(
    df: DataFrame, keys: Sequence[str], max_salts: int
) -> Column:
    """Estimate each key's salt count so that no bucket holds over 1/``max_salts`` of the rows.

    Sampling affects only the partitioning, never the join result.
    """
    # Built as SQL, because a thousand literals would each cost a call into the JVM.
    hash_sql = f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"
    sample = df.select(*keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(F.expr(hash_sql).alias("fingerprint")).count()
    salts_needed = F.floor(
        F.col("count") * 4 * max_salts / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = counts.filter(F.col("count") > 1).select(
        "fingerprint", salts_needed.alias("needed")
    )
    tiers = defaultdict(list)
    # The keys' relative frequencies sum to 1, so at most 4 * max_salts keys are collected.
    for key_hash, salt_count in hot_keys.filter(F.col("needed") > 0).collect():
        tiers[min(1 << salt_count.bit_length(), max_salts)].append(str(key_hash))
    cases = [
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in tiers.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)


def _has_row_index(df: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan followed only by projections and filters."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )


def _deterministic_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key, even for duplicate rows in different input splits.

    Unlike a random salt it doesn't depend on row order, so a task retried after an executor failure
    sends every row to the same partition as before. The file name and row index are preferred, as
    they still allow later filters to be pushed down to the scan.
    """
    if _has_row_index(df):
        metadata = df.metadataColumn("_metadata")
        return F.hash(metadata["file_name"], metadata["row_index"])
    non_key_cols = [
        field.name
        for field in df.schema
        if field.name not in keys
        and field.name.isidentifier()
        and isinstance(field.dataType, (NumericType, StringType, TimestampType))
    ]
    return F.hash(F.spark_partition_id(), *non_key_cols[:2])
