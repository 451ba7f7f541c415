"""Raw JSON response pages: usability, record extraction and strict field reading.

A fetch may land as raw HTTP response pages instead of typed feed rows. A
page is usable when its status is 200 and its body parses as a JSON array.
Each element that is an object with a non-empty text ``id`` is one record;
anything else is set aside with a reason (see :func:`quarantine`).

Bodies are parsed once per page into Spark's VARIANT type on the executors,
so no JSON leaves the JVM and pages are processed in parallel. Field values
are read strictly by JSON type: a text field holding a number or an object
reads as null rather than being coerced, and integers must be integral.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Per collection: record field -> how it is read. "text", "bool", "int",
# "double" read a scalar of that JSON type; "first_text" reads the first
# element of an array when that element is a text.
LAUNCH_FIELDS = {
    "name": "text", "date_utc": "text", "success": "bool", "rocket": "text",
    "payloads": "first_text", "launchpad": "text", "details": "text",
    "flight_number": "int", "upcoming": "bool", "date_precision": "text",
}
PAYLOAD_FIELDS = {
    "name": "text", "type": "text", "mass_kg": "double", "orbit": "text",
    "reference_system": "text", "customers": "first_text", "launch": "text",
}
ROCKET_FIELDS = {
    "name": "text", "type": "text", "stages": "int", "boosters": "int",
    "cost_per_launch": "int", "success_rate_pct": "int", "first_flight": "text",
    "country": "text", "company": "text",
}
LAUNCHPAD_FIELDS = {
    "name": "text", "region": "text", "locality": "text", "latitude": "double",
    "longitude": "double", "launch_attempts": "int", "launch_successes": "int",
}


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


# Readers of one field's value (a VARIANT, null when the field is absent).

def text_value(v: Column) -> Column:
    return F.when(_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def bool_value(v: Column) -> Column:
    return F.when(_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def double_value(v: Column) -> Column:
    return F.when(_is_number(_type(v)), F.try_variant_get(v, "$", "double"))


def int_value(v: Column) -> Column:
    """An integral JSON number as a long; fractions and other types read as null."""
    t = _type(v)
    as_double = F.try_variant_get(v, "$", "double")
    integral = t.isin(*INTEGER_TYPES) | (_is_number(t) & (as_double == F.floor(as_double)))
    return F.when(integral, F.try_variant_get(v, "$", "bigint"))


def first_text_value(v: Column) -> Column:
    """First element of an array when it is a text; null for anything else."""
    first = _field(v, "$[0]")
    return F.when(_type(v).startswith("ARRAY") & (_type(first) == "STRING"),
                  F.try_variant_get(first, "$", "string"))


READERS = {
    "text": text_value, "bool": bool_value, "int": int_value,
    "double": double_value, "first_text": first_text_value,
}


def read_text(record: Column, name: str) -> Column:
    return text_value(_field(record, f"$.{name}"))


def read_first_text(record: Column, name: str) -> Column:
    return first_text_value(_field(record, f"$.{name}"))


def parsed_pages(raw: DataFrame) -> DataFrame:
    """Every response with its array's elements as ``items``; null unless it is usable."""
    return raw.withColumn("items", F.when(F.col("http_status") == 200, _items(F.col("body"))))


def _value(body: Column, kind: str) -> Column:
    """The body read as one JSON value of a type; null when it isn't one.

    An empty list is put after it, so that anything left over in the body
    breaks the pair. The pair is named within a list of its own: Spark would
    parse the body once for each mention.
    """
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), f"array<{kind}>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.transform(F.array(pair), lambda p: F.when(F.size(p) == 2, p[0]))[0]


def _items(body: Column) -> Column:
    """The elements of a body that is one JSON array; else null."""
    return _value(body, "array<variant>")


def usable_pages(raw: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Status-200 responses whose body is a JSON array, as ``items array<variant>``.

    The body is read as the only element of a list, record by record: so text
    after the array makes it unusable, and its size has no limit but a text's.
    """
    if endpoint is not None:
        raw = raw.where(F.col("endpoint") == endpoint)
    return parsed_pages(raw).drop("body").where(F.col("items").isNotNull())


def page_elements(raw: DataFrame, endpoint: str | None = None) -> DataFrame:
    """One row per array element of every usable page, with its 0-based index.

    Pages without elements are dropped after the list is split: a filter on the
    list itself would make Spark parse every body once more.
    """
    if endpoint is not None:
        raw = raw.where(F.col("endpoint") == endpoint)
    pages = parsed_pages(raw).drop("body")
    keep = [c for c in pages.columns if c != "items"]
    return (pages.select(*keep, F.posexplode_outer("items").alias("record_index", "record"))
            .where(F.col("record_index").isNotNull()))


def _record_id(record: Column) -> Column:
    return read_text(record, "id")


def records(raw: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Loadable records: elements that are objects with a non-empty text id.

    Columns: the response columns, ``record_index int``, ``id string`` and
    ``record variant`` (the whole element, for field reading).
    """
    elements = page_elements(raw, endpoint)
    rid = _record_id(F.col("record"))
    return (elements
            .withColumn("id", rid)
            .where(_type(F.col("record")).startswith("OBJECT") & (F.length("id") > 0))
            .withColumn("record_index", F.col("record_index").cast("int")))


def read_fields(df: DataFrame, fields: dict[str, str], record: str = "record") -> DataFrame:
    """Add one column per field, read strictly from the record variant.

    The record is split once into a struct of VARIANT fields (key lookup is
    exact and case-sensitive; an absent key reads as null), then each field
    is read by its JSON type.
    """
    layout = ", ".join(f"`{name}` variant" for name in fields)
    split = df.withColumn("_fields", F.try_variant_get(F.col(record), "$", f"struct<{layout}>"))
    return split.withColumns({name: READERS[kind](F.col("_fields").getField(name))
                              for name, kind in fields.items()}).drop("_fields")


def quarantine(raw: DataFrame) -> DataFrame:
    """Responses and records that cannot be loaded, with the reason.

    Whole responses come first: ``http_status`` when the status is not 200,
    else ``malformed`` when the body is not JSON, else ``not_array``; these
    have a null ``record_index``. Inside usable pages, each element that is
    not an object with a non-empty text id is a ``bad_record``.
    """
    parsed = parsed_pages(raw.select("response_id", "fetch_id", "endpoint", "http_status", "body"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("items").isNull(),
                    F.when(_value(F.col("body"), "variant").isNull(), F.lit("malformed"))
                    .otherwise(F.lit("not_array"))))

    def row(index: Column, why: Column) -> Column:
        return F.struct(index.cast("int").alias("record_index"), why.alias("reason"))

    loadable = lambda v: (_type(v).startswith("OBJECT")
                          & F.coalesce(F.length(_record_id(v)) > 0, F.lit(False)))
    bad = F.filter(F.transform("items", lambda v, i: F.when(~loadable(v), row(i, F.lit("bad_record")))),
                   lambda r: r.isNotNull())
    return (parsed.withColumn("reason", reason)
            .withColumn("found", F.when(F.col("reason").isNotNull(),
                                        F.array(row(F.lit(None), F.col("reason")))).otherwise(bad))
            .select("response_id", "fetch_id", "endpoint", F.inline_outer("found"))
            # Filtered after the lists are split, so that bodies are parsed once.
            .where(F.col("reason").isNotNull()))
