"""Decoding and validation of JSON bid requests.

A body is parsed once into a variant, as the first element of an array whose second is the
body's own hash. Text after the object would move or break that second element, so a body is
only taken if it is one whole JSON value. Objects that repeat a key count as broken. A request
is valid when the body is a JSON object whose ``email`` and ``query`` are JSON strings (the empty string included). The checks look
at the JSON type of each value, because casting would accept the number 5 as the string "5".
The same expressions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC_JSON_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

REASON_BROKEN = "broken JSON"
REASON_NOT_OBJECT = "not a JSON object"
REASON_EMAIL_MISSING = "missing email"
REASON_EMAIL_TYPE = "non-string email"
REASON_QUERY_MISSING = "missing query"
REASON_QUERY_TYPE = "non-string query"


def _json_type(v: Column, field: str) -> Column:
    """The JSON type of ``v.field`` (``STRING``, ``BIGINT``, ``VOID`` for null, ...), or NULL."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _parse(raw: DataFrame, body: str) -> DataFrame:
    """Add the body as a variant, ``__json`` (NULL unless all of it is one JSON value), and the types of its parts.

    Each step is a projection of its own, so Spark compiles it and computes its values once for each row.
    """
    marked = raw.withColumn("__mark", F.sha2(body, 256))
    pair = marked.withColumn("__pair", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), "__mark", F.lit('"]'))))
    whole = F.try_variant_get("__pair", "$[1]", "string") == F.col("__mark")
    parsed = pair.withColumn("__json", F.when(whole, F.try_variant_get("__pair", "$[0]", "variant"))).drop("__mark", "__pair")
    v = F.col("__json")
    return parsed.withColumns({
        "__type": F.schema_of_variant(v), **{f"__type_{c}": _json_type(v, c) for c in ("email", "query", "floor_price", "site")}})


def _fields() -> Column:
    """The fields of a parsed body and the first failed check, as one struct."""
    v, email, query, price = (F.col(c) for c in ("__json", "__type_email", "__type_query", "__type_floor_price"))
    reason = (
        F.when(v.isNull(), F.lit(REASON_BROKEN))
        .when(~F.col("__type").startswith("OBJECT"), F.lit(REASON_NOT_OBJECT))
        .when(email.isNull(), F.lit(REASON_EMAIL_MISSING))
        .when(email != F.lit("STRING"), F.lit(REASON_EMAIL_TYPE))
        .when(query.isNull(), F.lit(REASON_QUERY_MISSING))
        .when(query != F.lit("STRING"), F.lit(REASON_QUERY_TYPE))
    )
    is_number = price.isin(*NUMERIC_JSON_TYPES) | price.startswith("DECIMAL")
    return F.struct(
        reason.alias("reason"),
        F.try_variant_get(v, "$.email", "string").alias("email"),
        F.try_variant_get(v, "$.query", "string").alias("query"),
        F.when(is_number, F.try_variant_get(v, "$.floor_price", "double")).alias("floor_price"),
        F.when(F.col("__type_site") == F.lit("STRING"), F.try_variant_get(v, "$.site", "string")).alias("site"),
    )


def decode(raw: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid``, ``reason`` and the decoded fields to each raw request row.

    ``reason`` names the first failed check (NULL for valid rows); ``email`` and ``query`` are
    exactly as decoded; ``floor_price`` is kept only when it is a JSON number and ``site`` only
    when it is a JSON string.

    The fields come out of an ``explode`` of one element: a later filter on them then tests the parsed
    row, where Spark would otherwise parse the body anew for every check that the filter names.
    """
    parsed = _parse(raw, body).select(*raw.columns, F.explode(F.array(_fields())).alias("__d"))
    valid = F.col("__d.reason").isNull()
    return parsed.select(
        *[F.col(c) for c in raw.columns], F.col("__d.reason").alias("reason"), valid.alias("valid"),
        *[F.when(valid, F.col(f"__d.{c}")).alias(c) for c in ("email", "query", "floor_price", "site")])


def one_per_request(raw: DataFrame, key: str = "request_id") -> DataFrame:
    """Keep one row per request id. Rows sharing an id are exact copies of one request."""
    return raw.dropDuplicates([key])


def accepted(decoded: DataFrame) -> DataFrame:
    """Valid requests in the ingest layout."""
    return decoded.filter(F.col("valid")).select(
        "request_id", "ts", "received_at", "email", "query", "floor_price", "site"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Invalid requests with the body exactly as received and the first failed check."""
    return decoded.filter(~F.col("valid")).select("request_id", "received_at", "body", "reason")


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """``day, file, line`` from text files in folders ``day=<date>``, as a table or a stream.

    LF, CR or both end a line. Lines of only spaces and tabs are skipped.
    """
    reader = (spark.readStream if stream else spark.read).schema("value string, day date")
    lines = reader.text(path).select("day", F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    return lines.filter(~F.col("line").rlike(r"^[ \t]*$"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``accepted``, the decoded fields and ``reason`` to each line that holds a request body."""
    return decode(lines, "line").select(
        "day", "file", "line", F.col("valid").alias("accepted"), "email", "query", "floor_price", "site", "reason")
