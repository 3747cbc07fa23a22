"""Raw daily sales extracts: typed, validated lines from text, one row per line.

A feed row is one text line of one received copy of an extract file
(``file_name``, ``received_at``); line 1 is the header. Files arrive dirty: a
byte-order mark on the header, carriage returns, padded fields, ``NA`` or blank
units, ``5.0`` for 5, day-first dates, short or long lines, free-text notes, and
headers listing the fields in another order. Parsing is all built-in column
expressions, so it runs in generated code on the executors.

Every data line gets exactly one status: ``accepted``, ``rejected`` (with the
first failing check as its reason) or ``empty`` (nothing left after trimming).
Checks run in this order: ``bad_header`` (the copy's header is not the four
names in some order), ``field_count``, ``bad_store``, ``bad_product``,
``bad_date``, ``bad_units``.

The header of each copy reaches its lines through an equi-join on the copy's
key. The header side has one row per copy; Spark broadcasts it when it is small
and otherwise shuffles, where adaptive execution splits a copy that holds a
large share of all lines (skew join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.dates import parse_date
from demandgrid.model import EXTRACT_FIELDS

COPY_KEY = ["file_name", "received_at"]
REASONS = ("bad_header", "field_count", "bad_store", "bad_product", "bad_date", "bad_units")

# White space and byte-order marks stripped from both ends of lines and fields.
_EDGES = " \t\n\r\x0b\x0c\ufeff"
_DIGITS = "^[0-9]+$"
_NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strip_edges(c: Column) -> Column:
    return F.btrim(c, F.lit(_EDGES))


def split_raw(text: Column) -> Column:
    """Pipe-separated fields of a line, untrimmed; empty fields kept."""
    return F.split(text, "[|]", -1)


def split_fields(text: Column) -> Column:
    """Pipe-separated fields of a cleaned line, each trimmed; empty fields kept.

    Used for header lines only: the lambda is evaluated outside generated code,
    so data lines trim just the four fields they use (see :func:`classify`).
    """
    return F.transform(split_raw(text), strip_edges)


def headers(feed: DataFrame) -> DataFrame:
    """One row per file copy with its header layout and field positions."""
    hdr = feed.where(F.col("line_no") == 1).select(
        *COPY_KEY, split_fields(strip_edges(F.col("line"))).alias("hdr")
    )
    ok = (F.size("hdr") == 4) & (F.array_sort("hdr") == F.array(*[F.lit(x) for x in sorted(EXTRACT_FIELDS)]))
    return hdr.select(
        *COPY_KEY,
        ok.alias("header_ok"),
        (F.col("hdr") == F.array(F.lit("Sku"), F.lit("Loc"), F.lit("Fecha"), F.lit("Uni"))).alias("swapped"),
        *[F.array_position("hdr", name).cast("int").alias(f"_pos_{name}") for name in EXTRACT_FIELDS],
    )


def classify(feed: DataFrame) -> DataFrame:
    """Every non-header line with its status, reason and typed fields.

    Columns: ``file_name, received_at, line_no, line, status, reason, Loc, Sku,
    Fecha, Uni``. Typed fields are what could be parsed; on an accepted line
    all are valid. The typed fields are not masked by the status, because each
    reference to the status would repeat the whole chain of checks once the
    optimizer inlines it.
    """
    lines = feed.where(F.col("line_no") != 1).withColumn("_text", strip_edges(F.col("line")))
    joined = lines.join(headers(feed), COPY_KEY, "left")
    fields = split_raw(F.col("_text"))

    def field(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        return strip_edges(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)))

    staged = joined.withColumn("_fields", fields).select(
        "*",
        field("Loc").alias("_l"),
        field("Sku").alias("_s"),
        field("Fecha").alias("_f"),
        field("Uni").alias("_u"),
    )
    loc = F.when(F.col("_l").rlike(_DIGITS), F.col("_l").try_cast("bigint"))
    sku = F.when(F.col("_s").rlike(_DIGITS), F.col("_s").try_cast("bigint"))
    day = parse_date(F.col("_f"))
    units_missing = (F.col("_u") == "NA") | (F.col("_u") == "")
    units_whole = F.col("_u").rlike(_NUMBER) & ~F.col("_u").rlike(r"\.\d*[1-9]")
    whole_part = F.regexp_extract("_u", r"^([^.]*)", 1)
    units_value = F.when(units_whole, F.when(whole_part.isin("", "+", "-"), 0).otherwise(whole_part.try_cast("bigint")))

    typed = staged.select(
        "*",
        loc.alias("_loc"),
        sku.alias("_sku"),
        day.alias("_day"),
        units_missing.alias("_u_missing"),
        units_value.alias("_uni"),
    )
    reason = (
        F.when(F.col("_text") == "", F.lit(None))
        .when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(F.size("_fields") != 4, F.lit("field_count"))
        .when(F.col("_loc").isNull(), F.lit("bad_store"))
        .when(F.col("_sku").isNull(), F.lit("bad_product"))
        .when(F.col("_day").isNull(), F.lit("bad_date"))
        .when(~F.col("_u_missing") & F.col("_uni").isNull(), F.lit("bad_units"))
    )
    status = (
        F.when(F.col("_text") == "", F.lit("empty"))
        .when(F.col("reason").isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    out = (
        typed.withColumn("reason", reason)
        .withColumn("status", status)
        .select(
            *COPY_KEY,
            "line_no",
            "line",
            "status",
            "reason",
            F.col("_loc").alias("Loc"),
            F.col("_sku").alias("Sku"),
            F.col("_day").alias("Fecha"),
            F.col("_uni").alias("Uni"),
        )
    )
    # A one-element generator is a boundary the optimizer does not push filters
    # through: a later filter on status then reads the classified row instead of
    # inlining (and repeating) the whole chain of checks.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Typed sales rows of the accepted lines, keyed by copy and line number."""
    return classified.where(F.col("status") == "accepted").select(
        *COPY_KEY, "line_no", "Loc", "Sku", "Fecha", "Uni"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines with their raw text and the reason."""
    return classified.where(F.col("status") == "rejected").select(*COPY_KEY, "line_no", "line", "reason")


def latest_copies(feed: DataFrame) -> DataFrame:
    """The latest received copy of each file name (one row per file name)."""
    return feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))


def first_copies(feed: DataFrame) -> DataFrame:
    """The first received copy of each file name (one row per file name)."""
    return feed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))


def feed_dates(feed: DataFrame) -> DataFrame:
    """The date field (third) of every data line with at least three fields, parsed strictly."""
    lines = feed.where(F.col("line_no") != 1).withColumn("_fields", split_raw(strip_edges(F.col("line"))))
    third = strip_edges(F.element_at("_fields", 3))
    return lines.where(F.size("_fields") >= 3).select(
        *COPY_KEY,
        "line_no",
        third.alias("text"),
        parse_date(third).alias("Fecha"),
    )


def file_audit(feed: DataFrame, classified: DataFrame) -> DataFrame:
    """Per received copy: line counts by status, header layout, and whether it is a re-send."""
    counts = classified.groupBy(*COPY_KEY).agg(
        F.count(F.lit(1)).alias("_data_lines"),
        F.sum((F.col("status") == "accepted").cast("long")).alias("accepted"),
        F.sum((F.col("status") == "rejected").cast("long")).alias("rejected"),
        F.sum((F.col("status") == "empty").cast("long")).alias("empty"),
    )
    copies = feed.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("lines"))
    firsts = first_copies(feed).withColumnRenamed("received_at", "_first")
    hdr = headers(feed).select(*COPY_KEY, "header_ok", "swapped")
    return (
        copies.join(counts, COPY_KEY, "left")
        .join(hdr, COPY_KEY, "left")
        .join(firsts, "file_name", "left")
        .select(
            *COPY_KEY,
            "lines",
            F.coalesce("accepted", F.lit(0)).alias("accepted"),
            F.coalesce("rejected", F.lit(0)).alias("rejected"),
            F.coalesce("empty", F.lit(0)).alias("empty"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
            F.coalesce("swapped", F.lit(False)).alias("swapped"),
            (F.col("received_at") > F.col("_first")).alias("resent"),
        )
    )


def reject_reasons(classified: DataFrame) -> DataFrame:
    """Rejected lines and distinct file copies per reason."""
    rejected = classified.where(F.col("status") == "rejected")
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(*COPY_KEY).alias("copies"),
    )
