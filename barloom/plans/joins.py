"""Skew-aware joins of a large fact table to a smaller lookup that may be too big to broadcast."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from barloom.plans.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.barloom.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.barloom.rowsPerTask"
_DEFAULT_BROADCAST_BYTES = 128 << 20
_DEFAULT_ROWS_PER_TASK = 2_000_000

# Any key outside the 10,000 most frequent has under 1/10,000 of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000

_SKEWED_KEY_INTERVAL_THRESHOLD = 256
_BUCKET_DAYS = 90
_LAST_BUCKET = (date(2070, 1, 1) - date(1970, 1, 1)).days // _BUCKET_DAYS


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` on ``keys``, with an optional extra join condition.

    The lookup is materialized once to estimate its size. If it fits within
    ``spark.barloom.broadcastBytes``, it is broadcast to avoid shuffling the facts. Otherwise both
    sides are shuffled, and skewed fact keys are salted across several tasks. ``how`` is inner,
    left, left_semi or left_anti.
    """
    lookup, [size_bytes] = materialize_with_metrics(lookup, _size_in_bytes(lookup))
    return _broadcast_or_salted_join(facts, lookup, size_bytes, keys, how, where)


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    day: Column,
    how: str = "inner",
) -> DataFrame:
    """Range-join each fact to the intervals that match its key and contain ``day``.

    ``intervals`` has inclusive date bounds ``valid_from`` and ``valid_to``, where null means
    unbounded. Both are dropped from the result. Keys with many intervals are also joined on a date
    bucket, so each fact is compared only with intervals near its day.
    """
    top_key = get(call_function("approx_top_k", xxhash64(*keys), lit(1)), 0)
    intervals, [size_bytes, max_intervals_per_key] = materialize_with_metrics(
        intervals, _size_in_bytes(intervals), top_key["count"]
    )
    facts = facts.withColumn("_day", day)
    contains_day = expr(
        "_day >= coalesce(valid_from, _day) AND _day <= coalesce(valid_to, _day)"
    )

    if (max_intervals_per_key or 0) > _SKEWED_KEY_INTERVAL_THRESHOLD:
        skewed_keys = (
            intervals.groupBy(keys)
            .count()
            .filter(col("count") > _SKEWED_KEY_INTERVAL_THRESHOLD)
        )
        facts, intervals = _add_date_buckets(facts, intervals, skewed_keys.select(keys))
        joined = lookup_join(facts, intervals, [*keys, "_bucket"], how, contains_day)
    else:
        joined = _broadcast_or_salted_join(
            facts, intervals, size_bytes, keys, how, contains_day
        )
    return joined.drop("_day", "_bucket", "valid_from", "valid_to")


def _broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    size_bytes: int,
    keys: list[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    threshold = facts.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    if size_bytes <= int(threshold):
        lookup = broadcast(lookup)
    else:
        facts, lookup = _salt_skewed_keys(facts, lookup, keys)
        keys = [*keys, "_salt"]

    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    joined = facts.join(lookup.withColumnsRenamed(aliases), condition, how)
    return joined.drop("_salt", *aliases.values())


def _size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the DataFrame's size as uncompressed Spark rows."""
    field_sizes = " + ".join(
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum(16L + {field_sizes}), 0)")


def _byte_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_expr(f"{value}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_expr("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_size}), 8)"
    return "8"


def _salt_skewed_keys(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed fact keys in proportion to their row counts, and replicate lookup rows per salt.

    The salt is derived from the input partition ID rather than the row or a random number, so
    identical rows are still distributed and task retries assign the same salts.
    """
    rows_per_task = int(
        facts.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    shard_counts = facts.groupBy(keys).agg(
        ceil(count("*") / rows_per_task).cast("int").alias("_shards")
    )
    skewed_keys = (
        shard_counts.filter("_shards > 1")
        .orderBy(desc("_shards"))
        .limit(_MAX_SALTED_KEYS)
    )
    skewed_keys = broadcast(materialize(skewed_keys))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(skewed_keys, keys, "left").select(
            *df.columns, expr(salt_expr).alias("_salt")
        )

    return (
        with_salt(facts, "spark_partition_id() % coalesce(_shards, 1)"),
        with_salt(lookup, "explode(sequence(0, coalesce(_shards, 1) - 1))"),
    )


def _add_date_buckets(
    facts: DataFrame, intervals: DataFrame, skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_bucket`` to both sides: a date bucket index for skewed keys, and 0 otherwise.

    Dates before 1970 are clamped to the first bucket and dates after 2069 to the last. This limits
    the replication of open-ended intervals without losing matches.
    """
    keys = skewed_keys.columns
    skewed_keys = skewed_keys.withColumn("_last", lit(_LAST_BUCKET))
    last_bucket = coalesce("_last", lit(0))

    def to_bucket(date_column: str, default: Column) -> Column:
        index = coalesce(floor(unix_date(date_column) / _BUCKET_DAYS), default)
        return least(greatest(index, lit(0)), last_bucket)

    def with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        joined = lookup_join(df, skewed_keys, keys, "left")
        return joined.select(*df.columns, bucket.alias("_bucket"))

    bucket_range = sequence(
        to_bucket("valid_from", lit(0)), to_bucket("valid_to", last_bucket)
    )
    return with_bucket(facts, to_bucket("_day", lit(0))), with_bucket(
        intervals, explode(bucket_range)
    )
