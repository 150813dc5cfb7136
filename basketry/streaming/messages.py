"""Encoding transactions as topic messages and decoding them back.

A message carries the invoice number as key and the whole line as a JSON
object. Decoding is permissive: a payload that is not one JSON object, or
that holds a field of the wrong kind, keeps its text in ``corrupt_record``
and gets null data fields instead of failing the job. The same functions
serve batch tables and streams.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.dates import parse_message_ts
from basketry.functions.numbers import whole_number_id
from basketry.schema import AMOUNT, MONEY, STORE_COLUMNS

# Layout of the JSON payload as decoded. CustomerID is read as text because
# producers write it as 17850, 17850.0 or "17850"; it is converted afterwards.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("TotalAmount", AMOUNT),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

DATA_COLUMNS = STORE_COLUMNS[3:-1]

# Fields that must be text, and those that must be numbers. Customer numbers may be written either way.
_TEXT_FIELDS = ("InvoiceNo", "StockCode", "Description", "InvoiceDate", "Country")
_NUMBER_FIELDS = ("Quantity", "UnitPrice", "TotalAmount")
_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"

# One payload as producers usually write it: its own fields only, each at most once and in this order, with plain values
# of the right kind. Other texts can be payloads too, but need a closer look.
_TEXT_VALUE = r'"[^"\\\x00-\x1F]*+"'
_NUMBER_VALUE = r"-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,17})?"
_USUAL_KINDS = {**dict.fromkeys(_TEXT_FIELDS, _TEXT_VALUE), **dict.fromkeys(_NUMBER_FIELDS, _NUMBER_VALUE)}
_USUAL_FIELDS = [
    rf'(?:"{f.name}"\s*+:\s*+(?:{_USUAL_KINDS.get(f.name, f"{_TEXT_VALUE}|{_NUMBER_VALUE}")}|null)\s*+,?\s*+)?+' for f in PAYLOAD_SCHEMA.fields[:-1]
]
_USUAL_PAYLOAD = r"^\s*+\{\s*+" + "".join(_USUAL_FIELDS) + r"\}\s*$"

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def encode_messages(clean: DataFrame) -> DataFrame:
    """``key, value`` per clean transaction: invoice number, and the row as JSON.

    ``InvoiceDate`` is written as UTC ``yyyy-MM-ddTHH:mm:ss.SSSZ``; null
    values are left out of the object.
    """
    payload = F.struct(
        F.col("invoice_no").alias("InvoiceNo"),
        F.col("stock_code").alias("StockCode"),
        F.col("description").alias("Description"),
        F.col("quantity").alias("Quantity"),
        F.date_format("invoice_ts", ISO_UTC_FORMAT).alias("InvoiceDate"),
        F.col("unit_price").alias("UnitPrice"),
        F.col("customer_id").alias("CustomerID"),
        F.col("country").alias("Country"),
        F.col("total_amount").alias("TotalAmount"),
    )
    return clean.select(F.col("invoice_no").cast("string").alias("key"), F.to_json(payload).alias("value"))


def payload_schema_from_sample(spark: SparkSession, sample: str) -> T.StructType:
    """The payload layout implied by one sample message, plus the corrupt-record field.

    Fields come out sorted by name and typed as the sample's values are, so a
    sample should write ids as text if producers may send them either way.
    """
    ddl = spark.range(1).select(F.schema_of_json(F.lit(sample)).alias("s")).first()["s"]
    inferred = T.DataType.fromDDL(ddl)
    return T.StructType([*inferred.fields, T.StructField("_corrupt_record", T.StringType())])


def with_decoded_payload(messages: DataFrame, value_col: str = "value", schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Add the decoded payload fields and ``corrupt_record`` to ``messages``.

    ``schema`` is the payload layout to parse with (see
    :func:`payload_schema_from_sample`); fields are cast to the store's types.

    A null payload gives null fields and a null ``corrupt_record``. Text that
    is empty, not JSON, not a single object, or has a field of the wrong
    kind is corrupt: every data field is null and the text is kept.

    The payload is parsed in a projection of its own for its values, and once
    more for their kinds unless a pattern has shown these to be right; the
    expressions above refer to the results, and Catalyst does not inline a
    parse into each reference because it is not a cheap expression. Only the payload's own fields are checked: fields with
    other names may hold anything, objects with the same names included.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}
    text = F.col(value_col).cast("string")
    # In brackets, anything that follows the first object makes the text a longer array or no JSON at all.
    parsed = (
        messages.withColumn("_text", text)
        .withColumn("_usual", F.col("_text").rlike(_USUAL_PAYLOAD))
        .withColumn("_parsed", F.from_json(F.col("_text"), schema, options))
        .withColumn("_json", F.when(~F.col("_usual"), F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit("]")))))
    )
    t, p = F.col("_text"), F.col("_parsed")

    def kind(path: str) -> Column:
        """JSON kind of one value of the payload, ``VOID`` if it is missing or null. Values within others don't matter."""
        return F.coalesce(F.schema_of_variant(F.try_variant_get("_json", f"$[0]{path}", "variant")), F.lit("VOID"))

    one_object = kind("").startswith("OBJECT<") & t.rlike(r"\}\s*$") & F.try_variant_get("_json", "$[1]", "variant").isNull()
    wrong_kind = reduce(
        or_,
        [~kind(f".{name}").isin("STRING", "VOID") for name in _TEXT_FIELDS]
        + [~kind(f".{name}").rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)") for name in _NUMBER_FIELDS],
    )
    odd_id = p["CustomerID"].isNotNull() & ~p["CustomerID"].cast("string").rlike(_NUMBER) if "CustomerID" in schema.fieldNames() else F.lit(False)
    flagged = parsed.withColumn(
        "_corrupt",
        t.isNotNull()
        & (p.isNull() | p["_corrupt_record"].isNotNull() | (~F.col("_usual") & (~one_object | wrong_kind)) | F.coalesce(odd_id, F.lit(False))),
    )
    ok = ~F.col("_corrupt")

    declared = {f.name: f.dataType for f in PAYLOAD_SCHEMA.fields}

    def field(name: str) -> Column:
        if name not in schema.fieldNames():
            return F.lit(None).cast(declared[name])
        value = F.when(ok, p[name])
        return value if schema[name].dataType == declared[name] else value.try_cast(declared[name])

    decoded = F.struct(
        field("InvoiceNo").alias("invoice_no"),
        field("StockCode").alias("stock_code"),
        field("Description").alias("description"),
        field("Quantity").alias("quantity"),
        field("InvoiceDate").alias("invoice_date"),
        field("UnitPrice").alias("unit_price"),
        whole_number_id(field("CustomerID"), T.StringType()).alias("customer_id"),
        field("Country").alias("country"),
        field("TotalAmount").alias("total_amount"),
        F.when(F.col("_corrupt"), t).alias("corrupt_record"),
    )
    # Spark moves filters on plain columns below the parse and repeats it in each of them; it keeps them above ``inline``.
    return flagged.select(*messages.columns, F.inline(F.array(decoded)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic coordinates plus typed transaction fields and ``corrupt_record``, one row per message."""
    return with_decoded_payload(messages.select("topic", "partition", "offset", "value")).select(*STORE_COLUMNS)


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be decoded: ``topic, partition, offset, payload, arrived_at``."""
    decoded = with_decoded_payload(messages.select("topic", "partition", "offset", "value", F.col("timestamp").alias("arrived_at")))
    return decoded.where(F.col("corrupt_record").isNotNull()).select(
        "topic", "partition", "offset", F.col("corrupt_record").alias("payload"), "arrived_at"
    )


def stored_transactions(store: DataFrame) -> DataFrame:
    """Decoded store rows ready for analysis: undecodable and empty rows dropped, dates as UTC times."""
    any_field = F.coalesce(*[F.col(c).cast("string") for c in DATA_COLUMNS]).isNotNull()
    return store.where(F.col("corrupt_record").isNull() & any_field).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        parse_message_ts("invoice_date").alias("invoice_ts"),
        "unit_price",
        "customer_id",
        "country",
        "total_amount",
    )


def sales_of(decoded: DataFrame) -> DataFrame:
    """Decoded messages with every field present and quantity and price above zero."""
    present = F.lit(True)
    for c in ("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"):
        present = present & F.col(c).isNotNull()
    return decoded.where(F.col("corrupt_record").isNull() & present & (F.col("quantity") > 0) & (F.col("unit_price") > 0))


def clean_sales(decoded: DataFrame) -> DataFrame:
    """Sales among decoded messages, with the columns of clean transactions."""
    return sales_of(decoded).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        parse_message_ts("invoice_date").alias("invoice_ts"),
        "unit_price",
        "customer_id",
        "country",
        (F.col("quantity") * F.col("unit_price")).cast(AMOUNT).alias("total_amount"),
    )


def stream_lines(decoded: DataFrame) -> DataFrame:
    """Decoded sales usable for live reports.

    ``invoice_ts`` is parsed as for stored transactions and ``amount`` is
    quantity x price. Producer retries stay, so they count each time.
    """
    return sales_of(decoded).select(
        "invoice_no",
        "stock_code",
        "customer_id",
        parse_message_ts("invoice_date").alias("invoice_ts"),
        (F.col("quantity") * F.col("unit_price")).cast(AMOUNT).alias("amount"),
    )
