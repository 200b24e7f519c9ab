"""Write pages as WARC 1.1 archives (ISO 28500), and read archives in parallel.

A task that starts mid-file cannot distinguish a record's version line from the same bytes inside a payload. Each such
line is therefore treated as a candidate whose ``Content-Length`` points to a successor. The actual records are the
candidates reachable from the start of the file, found by pointer jumping within each split and then across splits.

I/O goes through Spark's text source, which preserves raw bytes, so archives can be stored on any file system that Spark
supports.
"""

import datetime as dt
import string
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadshape.llm import frames

_VERSION_PREFIX = "WARC/1."
# Files are split into fragments on this delimiter. The leading newline prevents matches inside a header value.
_RECORD_DELIMITER = "\n" + _VERSION_PREFIX
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CorruptRecordMode = Literal["fail", "stop"]


def write(
    pages: DataFrame,
    path: str,
    capture_time: dt.datetime,
    min_revisit_bytes: int = 0,
    compression: Literal["none", "gzip"] = "none",
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory. ``capture_time`` is in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Rows tied for the smallest id are all responses, and null ids
    sort last. A null ``html`` becomes an empty payload, and a null ``url`` or id is omitted from the header. Other
    columns are ignored, and empty input produces no records. Gzip files are not splittable, so each is read by one task.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    by_digest = records.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    duplicate_payloads = (
        by_digest.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    records = frames.size_aware_join(
        records,
        frames.materialize(duplicate_payloads, "shared-payloads"),
        ["sha1"],
        "left",
    )
    # Serialized records omit their final line feed, which the writer adds as the line separator.
    records.select(_serialize_record(capture_time).cast("string")).write.text(
        path, compression, lineSep="\n"
    )


def _serialize_record(capture_time: dt.datetime) -> Column:
    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("first_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        _serialize_header("WARC/1.1", warc_fields),
        http_header,
        body,
        F.lit(_BLANK_LINE[:-1].encode()),
    )


def _serialize_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(_BLANK_LINE)
    ).cast("binary")


def _record_id(id_column: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit record can derive the id of its response record."""
    hex_digest = F.md5(F.concat_ws(":", "sha1", F.col(id_column).cast("string")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32. Every ten hex digits map to eight characters."""
    digits = F.concat(
        *(
            F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def read(
    spark: SparkSession, path: str, on_corrupt: CorruptRecordMode = "fail"
) -> DataFrame:
    """Read the uncompressed or ``.gz`` archives at ``path``, returning one row per record.

    ``payload`` is the record block without any HTTP header, and ``payload_bytes`` and ``payload_digest`` are computed
    from it. Revisit records have a null payload and take the original's size and digest from their headers. If a file's
    record chain breaks before EOF, the read fails, or with ``on_corrupt="stop"`` returns the records before the break.
    """
    fragments = _read_fragments(spark, path)
    index_df = _verify_candidates(fragments, on_corrupt)
    # Nearly all fragments are complete records and need no shuffle. Join the rest on content fingerprint rather than
    # offset, because a second scan may produce different file splits.
    join_keys = ["file", "fingerprint"]
    is_complete = F.col("is_record") & (
        F.col("at") + F.col("size") == F.col("successor")
    )
    partial_keys = frames.materialize(
        index_df.filter(~is_complete).select(join_keys).distinct(),
        "irregular-fragments",
    )
    complete_records = frames.size_aware_join(
        fragments, partial_keys, join_keys, "left_anti"
    ).select("file", "value")
    if partial_keys.isEmpty():
        return _parse_records(complete_records)
    partial_fragments = (
        frames.size_aware_join(fragments, partial_keys, join_keys, "left_semi")
        .select(*join_keys, "value")
        .distinct()
    )
    by_record = (
        _with_record_offset(index_df)
        .join(partial_fragments, join_keys)
        .groupBy("file", "record_at")
    )
    sorted_values = F.array_sort(F.collect_list(F.struct("at", "value")))["value"]
    reassembled_records = by_record.agg(
        F.array_join(sorted_values, _RECORD_DELIMITER).alias("value")
    )
    return _parse_records(
        complete_records.unionByName(reassembled_records.drop("record_at"))
    )


def locate_records(
    spark: SparkSession, path: str, on_corrupt: CorruptRecordMode = "fail"
) -> DataFrame:
    """Return the ``file``, ``offset`` and ``length`` of every record, in uncompressed bytes."""
    record_starts = _verify_candidates(_read_fragments(spark, path), on_corrupt).filter(
        "is_record"
    )
    offset = F.greatest(F.col("at") - len(_VERSION_PREFIX), F.lit(0))
    return record_starts.select(
        "file",
        offset.alias("offset"),
        (F.col("successor") - len(_VERSION_PREFIX) - offset).alias("length"),
    )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read the fragments between record delimiters, each with its file, input split and content fingerprint."""
    return spark.read.text(
        path, lineSep=_RECORD_DELIMITER, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.xxhash64("value").alias("fingerprint"),
        "value",
    )


def _extract_header_field(header: Column, name: str) -> Column:
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    header = F.col("header")
    block = F.col("block")
    http_header = F.col("http_header")
    block_start = F.octet_length(header) + len(_BLANK_LINE) + 1
    is_http = F.lower(_extract_header_field(header, "Content-Type")).startswith(
        "application/http"
    )
    payload = F.substr(
        block, F.coalesce(F.octet_length(http_header) + len(_BLANK_LINE), F.lit(0)) + 1
    )
    is_revisit = F.col("record_type") == "revisit"
    declared_digest = F.substring_index(
        _extract_header_field(header, "WARC-Payload-Digest"), ":", -1
    )
    return (
        records.withColumn("header", F.substring_index("value", _BLANK_LINE, 1))
        .withColumn("record_type", _extract_header_field(header, "WARC-Type"))
        .withColumn(
            "block",
            F.substr(
                F.col("value").cast("binary"), block_start, _content_length(header)
            ),
        )
        .withColumn(
            "http_header",
            F.when(is_http, F.substring_index(block.cast("string"), _BLANK_LINE, 1)),
        )
        .withColumn("payload", F.when(is_revisit, None).otherwise(payload))
        .withColumn("sha1", F.sha1("payload"))
        .select(
            _extract_header_field(header, "Page-ID").try_cast("long").alias("page_id"),
            F.when(is_revisit, _content_length(http_header))
            .otherwise(F.length("payload"))
            .cast("long")
            .alias("payload_bytes"),
            F.when(is_revisit, declared_digest)
            .otherwise(_base32(F.col("sha1")))
            .alias("payload_digest"),
            "record_type",
            _extract_header_field(header, "Refers-To-Page-ID")
            .try_cast("long")
            .alias("refers_to"),
            _extract_header_field(header, "WARC-Target-URI").alias("url"),
            "file",
            "header",
            "http_header",
            "payload",
        )
    )


def _content_length(header: Column) -> Column:
    return F.regexp_extract(header, r"(?i)\nContent-Length:[ \t]*([0-9]+)", 1).try_cast(
        "int"
    )


def _find_record_candidates(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's file offset (``at``), its expected ``successor`` offset, and the file's ``end``."""
    # If a block starts with the version prefix, the delimiter consumed the header's final line feed, so restore it.
    header = F.substring_index(F.concat("value", F.lit("\n")), _BLANK_LINE, 1)
    stride = (
        F.octet_length(header)
        + _content_length(header).cast("long")
        + 2 * len(_BLANK_LINE)
        + len(_VERSION_PREFIX)
    )
    fragment_sizes = fragments.select(
        "file",
        "split",
        "fingerprint",
        F.monotonically_increasing_id().alias("turn"),
        (F.octet_length("value") + len(_RECORD_DELIMITER)).alias("size"),
        F.when(header.rlike(r"^(WARC/1\.)?[0-9]\r\n"), stride).alias("stride"),
    )
    fragment_sizes = frames.materialize(fragment_sizes, "warc-fragments")
    file_window = Window.partitionBy("file")
    split_window = Window.partitionBy("file", "split").orderBy("turn")
    splits = fragment_sizes.groupBy("file", "split").agg(F.sum("size").alias("total"))
    splits = splits.withColumns(
        {
            "base": F.sum("total").over(file_window.orderBy("split")) - F.col("total"),
            "end": F.sum("total").over(file_window)
            - len(_RECORD_DELIMITER)
            + len(_VERSION_PREFIX),
        }
    )
    offset = F.col("base") + F.sum("size").over(split_window) - F.col("size")
    fragment_offsets = fragment_sizes.join(splits, ["file", "split"]).withColumn(
        "at", offset
    )
    # Clamp the size, since a file's last fragment has no trailing delimiter.
    extents = {
        "successor": F.col("at") + F.col("stride"),
        "size": F.least("size", F.col("end") - F.col("at")),
    }
    return fragment_offsets.withColumns(extents).drop("turn", "total", "base", "stride")


def _verify_candidates(
    fragments: DataFrame, on_corrupt: CorruptRecordMode
) -> DataFrame:
    """Return all candidates, setting ``is_record`` on those reachable from the start of their file."""
    candidates = frames.materialize(
        _find_record_candidates(fragments), "warc-candidates"
    )
    by_split = candidates.groupBy("file", "split")
    exits = by_split.applyInArrow(
        _find_split_exits, "file string, split long, at long, exit long, end long"
    )
    entries = _find_split_entries(frames.materialize(exits, "warc-exits"))
    if on_corrupt == "fail" and (
        broken_entry := entries.filter(~F.col("leads_on")).head()
    ):
        raise ValueError(
            f"the chain of records breaks before the end of {broken_entry.file}"
        )
    cogrouped = by_split.cogroup(entries.groupBy("file", "split"))
    schema = "file string, split long, fingerprint long, at long, size long, successor long, is_record boolean"
    return frames.materialize(
        cogrouped.applyInArrow(_mark_records, schema), "warc-index"
    )


def _build_successor_links(
    split: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sorted split's offsets, successor offsets and successor row indices. Chain tails point to themselves."""
    offsets = split["at"].to_numpy()
    successors = split["successor"].fill_null(-1).to_numpy()
    next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return (
        offsets,
        successors,
        np.where(offsets[next_idx] == successors, next_idx, np.arange(len(offsets))),
    )


def _find_split_exits(split: pa.Table) -> pa.Table:
    """Find the offset at which each candidate's chain exits the split."""
    split = split.sort_by("at")
    _, successors, jump_idx = _build_successor_links(split)
    for _ in range(len(split).bit_length()):
        jump_idx = jump_idx[jump_idx]
    return split.select(["file", "split", "at", "end"]).append_column(
        "exit", pa.array(successors[jump_idx])
    )


def _find_split_entries(exits: DataFrame) -> DataFrame:
    """Find where a file's record chain enters each split, and whether it reaches the next entry or EOF (``leads_on``).

    Each pointer-jumping iteration doubles the jump distance, so a file with 1,000 splits takes ten iterations.
    """
    file_starts = exits.filter(F.col("at") == 0)
    exit_targets = exits.select("file", F.col("exit").alias("at")).distinct()
    jumps = exits.join(exit_targets, ["file", "at"], "left_semi").unionByName(
        file_starts
    )
    jumps = jumps.withColumns({"jump": F.col("exit"), "reached": F.col("at") == 0})
    max_splits = (
        exits.select("file", "split")
        .distinct()
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .head()[0]
    )
    for _ in range(((max_splits or 1) - 1).bit_length()):
        jumps = frames.materialize(jumps, "warc-jumps")
        reached_targets = jumps.filter("reached").select(
            "file", F.col("jump").alias("at"), F.lit(True).alias("landed")
        )
        next_jumps = jumps.select(
            "file", F.col("at").alias("jump"), F.col("jump").alias("onward")
        )
        joined_df = jumps.join(reached_targets, ["file", "at"], "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        updated_columns = {
            "jump": F.col("onward"),
            "reached": F.coalesce("landed", "reached"),
        }
        jumps = joined_df.withColumns(updated_columns).drop("landed", "onward")
    expected_exit = F.coalesce(
        F.lead("at").over(Window.partitionBy("file").orderBy("at")), "end"
    )
    entries = jumps.filter("reached").select(
        "file", "split", "at", (F.col("exit") == expected_exit).alias("leads_on")
    )
    return frames.materialize(entries, "warc-entries")


def _mark_records(split: pa.Table, entry: pa.Table) -> pa.Table:
    """Mark the candidates reachable from the split's entry point. A split entirely inside one record has no entry."""
    split = split.sort_by("at")
    offsets, _, jump_idx = _build_successor_links(split)
    is_reachable = np.isin(offsets, entry["at"].to_numpy())
    for _ in range(len(split).bit_length()):
        is_reachable[jump_idx[is_reachable]] = True
        jump_idx = jump_idx[jump_idx]
    # Exclude the last candidate of a broken chain, since its end offset cannot be verified.
    if is_reachable.any() and not entry["leads_on"][0].as_py():
        is_reachable[np.flatnonzero(is_reachable)[-1]] = False
    return split.drop_columns("end").append_column("is_record", pa.array(is_reachable))


def _with_record_offset(index_df: DataFrame) -> DataFrame:
    """Return the fragments that belong to a record, with its start offset, which may be in an earlier split."""
    record_bounds = F.when(F.col("is_record"), F.struct("at", "successor"))
    prior_splits_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_record_per_split = index_df.groupBy("file", "split").agg(
        F.max(record_bounds).alias("head")
    )
    prior_records = last_record_per_split.select(
        "file", "split", F.max("head").over(prior_splits_window).alias("carried")
    )
    record = F.coalesce(
        F.max(record_bounds).over(Window.partitionBy("file", "split").orderBy("at")),
        "carried",
    )
    assigned_fragments = index_df.join(prior_records, ["file", "split"]).withColumn(
        "record", record
    )
    return assigned_fragments.filter(
        F.col("at") < F.col("record.successor")
    ).withColumn("record_at", F.col("record.at"))
