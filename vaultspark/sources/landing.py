"""Parse raw dropped files (one row per physical line) against declared schemas.

Valid rows go to bronze; every other non-header, non-blank line goes to a
quarantine with the reason it was rejected, so that valid + quarantined +
header + blank lines account for every line.  Lines are independent, so
parsing is a per-row projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions.text import csv_fields, is_wellformed_csv, parse_bigint, parse_date, strip_line, unquote, without_carriage_return

# Declared column order and types of the dropped customer CSV files.
CUSTOMER_CSV_COLUMNS = (
    ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
    ("phone", "string"), ("address", "string"), ("city", "string"), ("state", "string"),
    ("zip_code", "string"), ("created_date", "date"), ("updated_date", "date"),
)

# Declared fields of the dropped order JSON-lines files.
ORDER_JSON_FIELDS = ("order_id", "customer_id", "order_date", "total_amount", "status")

QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


@dataclass(frozen=True)
class Parsed:
    """Each parsed line once, as ``rows``.

    ``outcome`` is ``valid`` or ``quarantined``; the declared columns follow,
    and for a quarantined line the ``line`` itself and the ``reason``.
    """

    rows: DataFrame
    columns: tuple[str, ...]

    @property
    def valid(self) -> DataFrame:
        return self.rows.where(F.col("outcome") == "valid").select("file_name", "line_no", *self.columns)

    @property
    def quarantine(self) -> DataFrame:
        return self.rows.where(F.col("outcome") == "quarantined").select(*QUARANTINE_COLUMNS)


def _parsed(staged: DataFrame, reason: Column, columns: dict[str, Column]) -> Parsed:
    checked = staged.withColumn("_reason", reason)
    return Parsed(checked.select(
        F.when(F.col("_reason").isNull(), "valid").otherwise("quarantined").alias("outcome"),
        "file_name", "line_no", *[value.alias(name) for name, value in columns.items()],
        F.when(F.col("_reason").isNotNull(), F.col("line")).alias("line"), F.col("_reason").alias("reason")), tuple(columns))


def _typed(text: Column, type_name: str) -> Column:
    if type_name == "bigint":
        return parse_bigint(text)
    if type_name == "date":
        return parse_date(text)
    return text


def _csv_stage(lines: DataFrame, columns=CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """Cleaned text, kind (header, blank or data) and unquoted fields of each CSV line."""
    clean = strip_line(F.col("line"))
    return lines.select(
        "file_name", "line_no", "line", clean.alias("_text"),
        F.when(F.col("line_no") == 1, "header").when(clean == "", "blank").otherwise("data").alias("_kind"),
    ).withColumn("_wellformed", is_wellformed_csv(F.col("_text"))).withColumn(
        "_fields", F.transform(csv_fields(F.col("_text")), unquote))


def parse_csv_lines(lines: DataFrame, columns=CUSTOMER_CSV_COLUMNS) -> Parsed:
    """Parse CSV data lines: exactly ``len(columns)`` fields, typed fields must fit.

    Empty fields become NULL and all other text is kept exactly (zip codes
    keep leading zeros).  The first declared column is the business key and
    must be present.
    """
    staged = _csv_stage(lines, columns).where(F.col("_kind") == "data")
    n = len(columns)
    field = [F.get(F.col("_fields"), i) for i in range(n)]
    typed = [_typed(field[i], t) for i, (_, t) in enumerate(columns)]
    key_ok = typed[0].isNotNull()
    typed_ok = [(field[i].isNull() | typed[i].isNotNull()) for i, (_, t) in enumerate(columns) if t != "string"]
    all_typed = typed_ok[0]
    for cond in typed_ok[1:]:
        all_typed = all_typed & cond
    reason = (F.when(~F.col("_wellformed"), "malformed_csv")
              .when(F.size("_fields") != n, "field_count")
              .when(~key_ok, f"bad_{columns[0][0]}")
              .when(~all_typed, "bad_type"))
    return _parsed(staged, reason, {name: typed[i] for i, (name, _) in enumerate(columns)})


def conform_csv_lines(lines: DataFrame, columns=CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """Data lines with exactly ``len(columns)`` fields, cast to the declared types.

    A value that does not fit its type becomes NULL instead of failing.
    """
    n = len(columns)
    staged = _csv_stage(lines, columns).where((F.col("_kind") == "data") & (F.size("_fields") == n))
    return staged.select("file_name", "line_no",
                         *[_typed(F.get(F.col("_fields"), i), t).alias(name) for i, (name, t) in enumerate(columns)])


def type_failures(lines: DataFrame, columns=CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """Per declared column: non-empty values checked and those not fitting the type."""
    n = len(columns)
    staged = _csv_stage(lines, columns).where((F.col("_kind") == "data") & (F.size("_fields") == n))
    aggs = []
    for i, (name, t) in enumerate(columns):
        value = F.get(F.col("_fields"), i)
        aggs.append(F.count(value).alias(f"_c{i}"))
        aggs.append(F.count_if(value.isNotNull() & _typed(value, t).isNull()).alias(f"_f{i}"))
    counted = staged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(t).alias("declared_type"),
                              F.col(f"_c{i}").cast("bigint").alias("checked"),
                              F.col(f"_f{i}").cast("bigint").alias("failed"))
                     for i, (name, t) in enumerate(columns)])
    return counted.select(F.inline(rows))


def _json_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def parse_json_lines(lines: DataFrame) -> Parsed:
    """Parse order JSON lines with the declared field types.

    A line is valid when it is one complete JSON object, order_id is a
    non-NULL integer and every present non-NULL field has its type: integer
    ids, a yyyy-MM-dd date string, a JSON number with at most two decimals
    for the amount (a quoted amount is invalid), and a status string.
    Unknown fields are ignored; missing or null fields give NULL.
    """
    text = without_carriage_return(F.col("line"))
    staged = lines.select("file_name", "line_no", "line", text.alias("_text")).where(F.col("_text") != "")
    # The parser ignores text after the first whole value. Inside brackets, such text is an error or a second
    # element, unless it closes the bracket itself; then it can't also close a brace.
    wrapped = F.try_parse_json(F.concat(F.lit("["), "_text", F.lit("]")))
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), "_text", F.lit("}")))
    single = braced.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    staged = staged.withColumn("_v", F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))).withColumn("_shape", F.schema_of_variant(F.col("_v")))
    t = {f: _json_type(F.col("_v"), f) for f in ORDER_JSON_FIELDS}
    absent = {f: t[f].isNull() | (t[f] == "VOID") for f in ORDER_JSON_FIELDS}
    order_date = F.try_variant_get(F.col("_v"), "$.order_date", "string")
    amount = F.try_variant_get(F.col("_v"), "$.total_amount", "decimal(10,2)")
    amount_scale = F.regexp_extract(t["total_amount"], r"^DECIMAL\(\d+,(\d+)\)$", 1)
    amount_ok = ((t["total_amount"] == "BIGINT")
                 | (t["total_amount"].startswith("DECIMAL(") & (amount_scale.cast("int") <= 2))
                 | ((t["total_amount"] == "DOUBLE") & (amount.cast("double") == F.try_variant_get(
                     F.col("_v"), "$.total_amount", "double")))) & amount.isNotNull()
    reason = (F.when(F.col("_v").isNull(), "malformed_json")
              .when(~F.col("_shape").startswith("OBJECT"), "not_an_object")
              .when(absent["order_id"] | (t["order_id"] != "BIGINT"), "bad_order_id")
              .when(~absent["customer_id"] & (t["customer_id"] != "BIGINT"), "bad_customer_id")
              .when(~absent["order_date"] & ((t["order_date"] != "STRING") | parse_date(order_date).isNull()),
                    "bad_order_date")
              .when(~absent["total_amount"] & ~amount_ok, "bad_total_amount")
              .when(~absent["status"] & (t["status"] != "STRING"), "bad_status"))
    return _parsed(staged, reason, {
        "order_id": F.try_variant_get(F.col("_v"), "$.order_id", "bigint"),
        "customer_id": F.try_variant_get(F.col("_v"), "$.customer_id", "bigint"),
        "order_date": parse_date(order_date),
        "total_amount": amount,
        "status": F.try_variant_get(F.col("_v"), "$.status", "string")})
