"""Quote snapshots: JSON payload parsing and the latest quote per symbol.

Payload fields are read as raw JSON text and cast with ``try_cast``, so a
value of an unexpected type gives NULL for that field instead of marking the
whole object malformed.  Only text that is not a complete JSON object sets
the corrupt-record column, which is what ``payload_ok`` reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstack.functions.columns import nan_to_null

# Output field, payload key and type of each parsed quote field.
QUOTE_FIELDS = [
    ("quote_type", "quoteType", "string"),
    ("long_name", "longName", "string"),
    ("current_price", "currentPrice", "double"),
    ("change", "regularMarketChange", "double"),
    ("change_percent", "regularMarketChangePercent", "double"),
    ("volume", "regularMarketVolume", "bigint"),
    ("market_cap", "marketCap", "bigint"),
]

_CORRUPT = "_corrupt_record"
_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(key, T.StringType()) for _, key, _ in QUOTE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())])

PARSED_COLUMNS = ["snapshot_id", "symbol", "captured_at", "payload_ok",
                  *[name for name, _, _ in QUOTE_FIELDS]]
LATEST_COLUMNS = ["symbol", "snapshot_id", "captured_at", "long_name", "current_price",
                  "change", "change_percent", "volume", "market_cap"]


def parse_payloads(snapshots: DataFrame, *kept: str) -> DataFrame:
    """Typed quote fields, and the columns ``kept``, for every delivered snapshot (copies not yet removed).

    ``payload_ok`` is true for a non-NULL complete JSON object, ``{}`` included;
    otherwise every field is NULL.  Absent keys, JSON null and NaN give NULL.
    Whole numbers may be written with a fraction or an exponent (``2.5E9``).
    """
    parsed = F.from_json("payload", _PAYLOAD_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                          "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    # The parser stops at the end of the first object and ignores what follows it.
    closed = F.rtrim(F.col("payload"), F.lit(" \t\r\n")).endswith("}")
    ok = F.coalesce(F.col("_p").isNotNull() & F.col(f"_p.{_CORRUPT}").isNull() & closed, F.lit(False))
    fields = {}
    for name, key, kind in QUOTE_FIELDS:
        raw = F.col(f"_p.{key}")
        if kind == "bigint":
            value = F.expr(f"try_cast(try_cast(`_p`.`{key}` AS decimal(38, 6)) AS bigint)")
        else:
            value = raw if kind == "string" else F.expr(f"try_cast(`_p`.`{key}` AS {kind})")
        if kind == "double":
            value = nan_to_null(value)
        fields[name] = F.when(F.col("payload_ok"), value)
    return (snapshots.withColumn("_p", parsed)
            .withColumn("payload_ok", ok)
            .withColumns(fields)
            .select(*PARSED_COLUMNS, *kept))


def scan_quotes(snapshots: DataFrame) -> DataFrame:
    """One parsed row per ``snapshot_id``.

    Parsing runs before the de-duplication shuffle, so only the narrow typed
    fields move across the network, not the long payload text.
    """
    return parse_payloads(snapshots).dropDuplicates(["snapshot_id"])


def newest(fields: list[str]) -> Column:
    """Aggregate: ``fields`` of the well-formed snapshot with the greatest ``(captured_at, snapshot_id)``.

    Malformed snapshots have a NULL order, which ``max_by`` passes over.  As a
    filter, the condition would move below the parser and parse each payload again.
    """
    order = F.when(F.col("payload_ok"), F.struct("captured_at", "snapshot_id"))
    return F.max_by(F.struct(*fields), order)


def latest_quotes(parsed: DataFrame) -> DataFrame:
    """Each symbol's well-formed snapshot with the greatest ``(captured_at, snapshot_id)``.

    Copies are harmless to ``max_by``, so no de-duplication is needed, and the
    aggregate is combined map-side: a symbol holding a large share of all
    snapshots never reaches one task whole.
    """
    fields = [c for c in LATEST_COLUMNS if c != "symbol"]
    return (parsed.groupBy("symbol").agg(newest(fields).alias("q")).filter(F.col("q").isNotNull())
            .select("symbol", *[F.col(f"q.{c}").alias(c) for c in fields]))
