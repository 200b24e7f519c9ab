"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm import arrays
from loadshape.operators.joins import MAX_BROADCAST_ROWS, skew_join
from loadshape.runtime import new_scratch_path

# The single-hash Bloom filter is capped at 32 MB. Below the cap, its false positive rate is about 3%.
MAX_SIEVE_BITS = 1 << 28
_BLOOM_BITS_PER_KEY = 32


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply a vectorised ``func`` to the ``text`` column in bounded chunks, without splitting any text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in arrays.text_slices(texts)]
        )

    # Marked nondeterministic only to stop the optimiser from duplicating the UDF call in filters on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitize_text()
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns, replacing any columns with the same names."""
    temp_col = fields[0]
    return (
        df.drop(*fields)
        .withColumn(temp_col, struct_col)
        .withColumns({name: F.col(temp_col)[name] for name in fields})
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it runs once and later steps can prune their reads."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a wide ``df`` to a narrow, materialized ``lookup_df`` with minimal shuffling. Join key types must match.

    A lookup table with few rows is broadcast. For a larger one, a Bloom filter of its keys is broadcast instead, and
    rows that it rejects skip the shuffle. If the keys would saturate the filter, all rows are shuffled.
    """
    n_keys = lookup_df.count()
    if n_keys <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(on), how)
    if 2 * n_keys > MAX_SIEVE_BITS:
        return skew_join(df, lookup_df, on, how)
    flagged = _with_bloom_flag(
        df, lookup_df, on, min(_BLOOM_BITS_PER_KEY * n_keys, MAX_SIEVE_BITS)
    )
    joined = skew_join(flagged.filter("may_match").select("row.*"), lookup_df, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.filter("NOT may_match").select("row.*"), allowMissingColumns=True
    )


def _with_bloom_flag(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], n_bits: int
) -> DataFrame:
    """Return each ``row`` with a ``may_match`` flag, true for all keys in ``lookup_df`` and some false positives."""
    slot = F.pmod(F.xxhash64(*on), F.lit(n_bits)) + 1
    position_cols = [
        F.bitmap_bucket_number(slot).alias("page"),
        F.bitmap_bit_position(slot).alias("bit"),
    ]
    bitmaps = (
        lookup_df.select(position_cols)
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    byte = F.conv(
        F.hex(F.substr("bitmap", F.shiftright("bit", 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    joined = df.select(F.struct("*").alias("row"), *position_cols).join(
        F.broadcast(bitmaps), "page", "left"
    )
    return joined.select(
        "row", F.getbit(byte, F.col("bit") % 8).eqNullSafe(1).alias("may_match")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window function, this never sends a whole group to one task."""
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(df, aggregated, keys)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by id, keeping the row whose text sorts last.

    The ids are checked for duplicates first, so texts are shuffled only when necessary.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_docs
    sort_key = F.struct(sanitize_text(), F.xxhash64(F.to_json(F.struct("*"))))
    return (
        valid_docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample at most ``size`` labelled ids by hash and return their ``docs`` rows with a ``label`` column.

    Null labels are ignored. Conflicting labels for an id are resolved by majority vote, with ties counted as positive.
    """
    votes = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("vote")
    ).dropna()
    majority_labels = votes.groupBy("doc_id").agg((F.avg("vote") >= 0.5).alias("label"))
    matched_labels = majority_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    # Prefilter by hash, since a limit alone would make every task return that many rows.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = (
        matched_labels.filter(sample_key * matched_labels.count() <= 2 * size + 50)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
    return docs.drop("label").join(F.broadcast(sampled), "doc_id")
