"""The product catalogue refresh: parsing its raw CSV lines and merging it into the catalogue.

The refresh arrives as raw text lines (``line_number``, ``line``). Parsing is
done with Spark's regular-expression functions, line by line, so it runs in
every task in parallel and keeps malformed lines with their line number and a
reason instead of failing the job or dropping them silently.

Format: line 1 is the header ``product_id,product_name,aisle_id,department_id``.
Fields are separated by commas. A field that starts with a double quote runs
to its closing quote, a doubled quote inside stands for one quote, and the
quoted text is kept exactly (spaces included). Other fields are kept as they
are and cannot contain a comma. One trailing carriage return is removed; lines
then empty are skipped.

A line is valid when its quoting is well formed, it has exactly four fields,
``product_id`` and ``department_id`` are base-10 integers and ``aisle_id`` is
an integer or empty. An empty name or aisle becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_HEADER = "product_id,product_name,aisle_id,department_id"

# One CSV field: a quoted field (doubled quotes inside) or an unquoted field
# that does not start with a quote and holds no comma (possibly empty). Repeats are
# possessive, so a line of any length is matched without recursion.
_FIELD = r'"(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?+'
_ANY_FIELDS = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FOUR_FIELDS = rf"^({_FIELD}),({_FIELD}),({_FIELD}),({_FIELD})\z"
_QUOTED = r'"(?:[^"]++|"")*+"'
_INTEGER = r"^-?[0-9]+\z"

CATALOG_COLUMNS = ("line_number", "product_id", "product_name", "aisle_id", "department_id")


def _unquote(field: F.Column) -> F.Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _integer(text: F.Column) -> F.Column:
    """The field as a BIGINT when it is a base-10 integer that fits, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def _fields(raw: DataFrame) -> DataFrame:
    line = F.col("line")
    text = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    body = raw.filter(F.col("line_number") > 1).select("line_number", "line", text.alias("_text"))
    body = body.filter(F.col("_text") != "")
    t = F.col("_text")
    field_count = F.size(F.split(F.regexp_replace(t, _QUOTED, ""), ",", -1))
    raw_fields = [F.regexp_extract(t, _FOUR_FIELDS, i) for i in range(1, 5)]
    pid, name, aisle, dept = (_unquote(f) for f in raw_fields)
    quotes = F.length(t) - F.length(F.regexp_replace(t, '"', ""))
    reason = (
        F.when(~t.rlike(_ANY_FIELDS) & (quotes % 2 == 1), F.lit("unterminated_quote"))
        .when(~t.rlike(_ANY_FIELDS), F.lit("bad_quoting"))
        .when(field_count < 4, F.lit("too_few_fields"))
        .when(field_count > 4, F.lit("too_many_fields"))
        .when(_integer(pid).isNull(), F.lit("bad_product_id"))
        .when((aisle != "") & _integer(aisle).isNull(), F.lit("bad_aisle_id"))
        .when(_integer(dept).isNull(), F.lit("bad_department_id"))
    )
    return body.select(
        "line_number",
        "line",
        reason.alias("reason"),
        _integer(pid).alias("product_id"),
        F.when(name != "", name).alias("product_name"),
        F.when(aisle != "", _integer(aisle)).alias("aisle_id"),
        _integer(dept).alias("department_id"),
    )


def parse_catalog(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw refresh lines into typed product rows and quarantined lines.

    Returns ``(valid, quarantine)``: valid rows carry ``line_number``,
    ``product_id``, ``product_name``, ``aisle_id`` and ``department_id``;
    quarantined lines carry ``line_number``, the raw ``line`` and ``reason``.
    Repeated lines give repeated rows under their own line numbers.
    """
    fields = _fields(raw)
    valid = fields.filter(F.col("reason").isNull()).select(*CATALOG_COLUMNS)
    quarantine = fields.filter(F.col("reason").isNotNull()).select("line_number", "line", "reason")
    return valid, quarantine


def upsert_catalog(products: DataFrame, refresh: DataFrame) -> DataFrame:
    """Merge parsed refresh rows into the product table.

    For each product id in the refresh, the row with the highest line number
    wins and replaces the product's name, aisle and department (nulls
    included); new ids are added; other products are kept unchanged and none
    is deleted. Values are copied as given. Merging the same refresh again
    gives the same table.
    """
    winners = refresh.groupBy("product_id").agg(
        F.max_by(
            F.struct("product_name", "aisle_id", "department_id"), F.col("line_number")
        ).alias("_w")
    )
    merged = products.join(winners, "product_id", "full_outer")
    has_update = F.col("_w").isNotNull()
    return merged.select(
        "product_id",
        F.when(has_update, F.col("_w.product_name")).otherwise(F.col("product_name")).alias("product_name"),
        F.when(has_update, F.col("_w.aisle_id")).otherwise(F.col("aisle_id")).alias("aisle_id"),
        F.when(has_update, F.col("_w.department_id"))
        .otherwise(F.col("department_id"))
        .alias("department_id"),
    )
