"""CSV files held as raw lines of text: which records are malformed, and clean flights from the rest.

A quoted value may run over several lines, so whether a line begins a record
depends on all lines before it. Each line either opens or closes a quote whatever
came before, or keeps or turns the state it meets. A running window over the
lines of a file adds that up, without holding the file in memory. Everything is
done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway import schema as S
from skyway.functions.parsing import parse_iso_date, parse_number
from skyway.operators.clean import drop_null_keys, fill_defaults

#: Text of a quoted value up to its closing quote; a doubled quote stands for one.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = rf'"{_INSIDE}"'
#: A value as it should be, and one that may have text behind its closing quote.
_CLEAN = rf'(?:{_QUOTED}(?=,|\z)|(?!")[^,]*+)'
_ANY = rf'(?:{_QUOTED}[^,]*+|(?!")[^,]*+)'
#: Text that ends inside a quoted value, read from the start of a value and from inside one.
_OPENS = rf'\A(?:{_ANY},)*+"{_INSIDE}\z'
_STAYS_OPEN = rf'\A{_INSIDE}(?:\z|"[^,]*+,(?:{_ANY},)*+"{_INSIDE}\z)'
_AFTER_QUOTE = rf'\A(?:{_CLEAN},)*+{_QUOTED}[^,]'

FEED_COLUMNS = ["fl_date", "airline", "airline_code", "fl_number", "origin", "origin_city", "dest", "dest_city",
                "dep_delay", "arr_delay", "cancelled", "distance", "note"]


def _value_count(record: Column) -> Column:
    """Commas outside quoted values, and one."""
    bare = F.regexp_replace(record, rf'(\A|,)"{_INSIDE}(?:"|\z)', "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def records(lines: DataFrame) -> DataFrame:
    """The records of every file after its header.

    Has `line_id` (of the record's first line), `source_file`, `record` as written,
    `header`, the numbers of values `expected` by the header and `found`, and the
    `reason` why the record is malformed, NULL if it isn't.
    """
    before = Window.partitionBy("source_file").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("source_file").orderBy("line_id")
    text = F.coalesce("text", F.lit(""))
    outside, inside = text.rlike(_OPENS).cast("int"), text.rlike(_STAYS_OPEN).cast("int")
    # A line turns the state if it opens from outside and closes from inside; it sets it if both end alike.
    marked = lines.select("line_id", "source_file", text.alias("text"), outside.alias("_out"), inside.alias("_in"))
    turns = F.sum(F.when(F.col("_out") > F.col("_in"), 1).otherwise(0)).over(upto)
    marked = marked.withColumn("_turns", turns).withColumn(
        "_set", F.when(F.col("_out") == F.col("_in"), (F.col("_out") + F.col("_turns")) % 2))
    state = (F.coalesce(F.last("_set", ignorenulls=True).over(before), F.lit(0)) + F.coalesce(F.last("_turns").over(before), F.lit(0))) % 2
    marked = marked.withColumn("_open", state == 1)
    starts = F.when(~F.col("_open"), F.col("line_id"))
    marked = marked.withColumn("_record", F.last(starts, ignorenulls=True).over(upto)).where("_open OR text <> ''")
    held = F.array_sort(F.collect_list(F.struct("line_id", "text")))
    whole = marked.groupBy("source_file", F.col("_record").alias("line_id")).agg(
        F.array_join(F.transform(held, lambda line: line["text"]), "\n").alias("record"))
    first = Window.partitionBy("source_file").orderBy("line_id")
    counted = whole.withColumn("found", _value_count(F.col("record"))).withColumns({
        "header": F.first("record").over(first), "expected": F.first("found").over(first), "_first": F.first("line_id").over(first)})
    reason = (F.when(F.col("record").rlike(_OPENS), "open_quote").when(F.col("record").rlike(_AFTER_QUOTE), "after_quote")
              .when(F.col("found") != F.col("expected"), "field_count"))
    return counted.where("line_id > _first").select("line_id", "source_file", "record", "header", "expected", "found", reason.alias("reason"))


def malformed_records(lines: DataFrame) -> DataFrame:
    """Every record that a CSV reader would misread, with its file, its text and the reason.

    `open_quote`: the file ends inside a quoted value. `after_quote`: text follows a
    closing quote. `field_count`: more or fewer values than the header has.
    """
    return records(lines).where("reason IS NOT NULL").select(
        "line_id", "source_file", "record", "reason", F.col("expected").cast("int"), F.col("found").cast("int"))


def _values(record: Column) -> Column:
    """The values of a well-formed record: empty ones NULL, quoted ones without their quotes."""
    written = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf",({_QUOTED}|[^,]*+)"), F.lit(1))
    unquoted = lambda v: F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))
    return F.transform(written, lambda v: F.when(v.startswith('"'), unquoted(v)).when(v != "", v))


def _header_names(header: Column) -> Column:
    return F.transform(_values(header), lambda name: F.lower(F.trim(F.coalesce(name, F.lit("")))))


def colliding_headers(lines: DataFrame) -> DataFrame:
    """Files in whose header two names are equal once trimmed and in lower case; their records can't be bound."""
    names = _header_names(F.col("header"))
    found = records(lines).select("source_file", "header").distinct()
    return found.where(F.size(F.array_distinct(names)) < F.size(names))


def first_reports(lines: DataFrame) -> DataFrame:
    """Clean flights from raw lines, each with the values of its first record in line order.

    Values are bound by the names in their file's header. Malformed records and files
    with colliding names are left out (see `malformed_records`, `colliding_headers`),
    and so are records without a whole flight key. `reports` counts a flight's records.
    """
    names = _header_names(F.col("header"))
    usable = F.col("reason").isNull() & (F.size(F.array_distinct(names)) == F.size(names))
    # Binding the others would fail, and filters may run after it.
    bound = records(lines).select("line_id", "source_file", F.when(usable, F.map_from_arrays(names, _values(F.col("record")))).alias("_bound"))
    flights = bound.select("line_id", "source_file", *[F.try_element_at("_bound", F.lit(c)).alias(c) for c in FEED_COLUMNS])
    numbers = {c: parse_number(c, "float") for c in FEED_COLUMNS if c in S.NUMERIC_COLUMNS}
    clean = fill_defaults(drop_null_keys(flights.withColumns({"fl_date": parse_iso_date("fl_date"), **numbers}), S.FLIGHT_KEY), S.FLAG_DEFAULTS)
    rest = [c for c in ("source_file", *FEED_COLUMNS) if c not in S.CODE_KEY]
    kept = clean.groupBy(*S.CODE_KEY).agg(F.min(F.struct("line_id", *rest)).alias("_first"), F.count("*").alias("reports"))
    return kept.select(*S.CODE_KEY, "_first.*", "reports").select("line_id", "source_file", *FEED_COLUMNS, "reports")
