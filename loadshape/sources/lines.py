"""Parse raw feed lines into fields, one line at a time.

Quoted fields cannot span lines, so a malformed line affects no other record and large files can be split across tasks.
Each parser takes the columns ``file`` and ``text``, and returns the schema's fields followed by a ``line`` struct with
the file, the text and any parse error (``fault``). All source fields of a malformed line are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

LINE = "line"

# Escape sequences for characters that a tagged line cannot contain. The escape character itself must come first.
ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
# The partition value that Spark writes for a null tag.
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Matches one field, either unquoted or quoted per RFC 4180, and its trailing comma.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'


def parse_tagged_csv(
    lines_df: DataFrame, schema: StructType, tags: Sequence[str]
) -> DataFrame:
    """Parse CSV lines prefixed with ``tags``. Fields may be quoted and use ``ESCAPES``. Missing fields are null."""
    text = raw_text = F.col("text")
    for character, escape in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    terminated = F.concat(text, F.lit(","))
    has_quote = raw_text.contains('"')
    has_valid_quotes = has_quote & terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})++\z")
    tokens = F.when(
        has_valid_quotes, F.regexp_extract_all(terminated, F.lit(_CSV_FIELD_PATTERN))
    ).otherwise(F.split(text, ","))
    # Fast path: nearly all lines have no quotes or escapes and only need to be split.
    fields = F.when(
        has_quote | raw_text.contains("%"), F.transform(tokens, _unquote_field)
    ).otherwise(F.split(raw_text, ","))
    return _apply_schema(
        lines_df, fields, has_quote & ~has_valid_quotes, schema.names, schema, tags
    )


def parse_untagged_csv(
    lines_df: DataFrame, schema: StructType, tags: Sequence[str]
) -> DataFrame:
    """Parse unmodified source lines, which are never quoted. Read ``tags`` from folder names like ``series_id=7``."""
    fields = F.concat(
        F.array(*map(_partition_value_from_path, tags)), F.split("text", ",")
    )
    field_names = [*tags, *(name for name in schema.names if name not in tags)]
    return _apply_schema(
        lines_df, fields, F.col("text").contains('"'), field_names, schema, tags
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse one JSON document per line."""
    parse_schema = StructType([*schema]).add("unread", "string")
    document = F.from_json(
        "text", parse_schema, {"columnNameOfCorruptRecord": "unread"}
    )
    parsed_df = lines_df.select("file", "text", F.inline(F.array(document)))
    return _with_line_metadata(
        parsed_df.withColumn(
            "fault", F.when(F.col("unread").isNotNull(), "malformed JSON")
        ),
        schema,
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _partition_value_from_path(name: str) -> Column:
    """Extract a partition value from the file path. It is percent-encoded twice: as a folder name and in the URI."""
    encoded = F.replace(
        F.regexp_extract("file", f".*/{name}=([^/]*)/", 1), F.lit("+"), F.lit("%252B")
    )
    # Fast path: this runs for every line, and nearly all tags can be extracted without the regex or any decoding.
    suffix = F.substring_index("file", f"/{name}=", -1)
    is_plain = (
        (F.octet_length(suffix) < F.octet_length("file"))
        & suffix.contains("/")
        & ~suffix.contains("%")
    )
    tag = F.when(is_plain, F.substring_index(suffix, "/", 1)).otherwise(
        F.try_url_decode(F.try_url_decode(encoded))
    )
    return F.nullif(tag, F.lit(_HIVE_NULL_PARTITION))


def _apply_schema(
    lines_df: DataFrame,
    fields: Column,
    has_stray_quote: Column,
    field_names: Sequence[str],
    schema: StructType,
    tags: Sequence[str],
) -> DataFrame:
    """Convert the string array ``fields``, ordered as in ``field_names``, into the columns of ``schema``.

    An empty field becomes null unless it was quoted.
    """
    split_df = lines_df.withColumns(
        {"texts": fields, "has_quote": F.col("text").contains('"')}
    )
    values = {}
    for index, name in enumerate(field_names):
        text = F.get("texts", index)
        dtype = schema[name].dataType
        values[name] = (
            F.when(F.col("has_quote") | (text != ""), text)
            if dtype == StringType()
            else text.try_cast(dtype)
        )
    parse_error = F.when(has_stray_quote, "stray quote").when(
        F.size("texts") > len(field_names), "too many fields"
    )
    for name in tags:
        if schema[name].dataType != StringType():
            parse_error = parse_error.when(values[name].isNull(), f"unreadable {name}")
    typed_df = split_df.withColumns({**values, "fault": parse_error})
    # A single-row generator stops Spark from inlining these expressions into every downstream filter, which would
    # make the generated code too large for the JVM to compile.
    return _with_line_metadata(
        typed_df.select(
            "file", "text", F.inline(F.array(F.struct(*field_names, "fault")))
        ),
        schema,
        tags,
    )


def _with_line_metadata(
    df: DataFrame, schema: StructType, tags: Sequence[str] = ()
) -> DataFrame:
    columns = [
        (
            name
            if name in tags
            else F.when(F.col("fault").isNull(), F.col(name)).alias(name)
        )
        for name in schema.names
    ]
    return df.select(*columns, F.struct("file", "text", "fault").alias(LINE))
