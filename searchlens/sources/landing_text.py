"""Landing files held as text, one row per landing: splitting, judging and reading their records.

A file is ';'-separated text with a header and one record per line. A field in double
quotes may hold ';', line feeds and doubled quotes (each pair means one). Splitting and judging are Spark expressions.
A landing is judged alone; the first that applies is its ``reason``, null if it is sound:

* ``empty``: the text is null or has no characters;
* ``bad_header``: the first record isn't the header of the file's kind, or the name tells no kind;
* ``bad_record``: a record doesn't have its header's number of fields, a quoted field is never
  closed, or text follows a closing quote;
* ``bad_number``: a value or date is neither empty nor a whole number of 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from searchlens.schemas import LANDED_KINDS
from searchlens.sources.landing_csv import FILE_COLUMNS, SUFFIX

HEADERS = {kind: [name for name in schema.fieldNames() if name not in FILE_COLUMNS]
           for kind, (_, schema, _) in LANDED_KINDS.items()}
FIELD_TYPES = {field.name: field for _, schema, _ in LANDED_KINDS.values() for field in schema.fields}
# Records of all kinds in one layout; columns that a kind lacks are null.
RECORDS = StructType([StructField("kind", StringType()), *[FIELD_TYPES[name] for name in (
    "source_file", "loaded_at", "geoName", "geoCode", "topic_title", "query", "value", "results_type",
    "date", "geo", "hl", "search_term")]])

# A field in quotes, and one without. Possessive groups never go back, so a field may be of any length.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'(?:{QUOTED}(?=[;\n]|\z)|(?!")[^;\n]*+)'
# A record up to its line feed or the end; each begins where the one before it ended.
RECORD = rf"\G(?!\z){FIELD}(?:;{FIELD})*+(?:\n|\z)"


def split_records(content: Column) -> Column:
    """The records of a text with their line feeds, as far as it can be read."""
    return F.regexp_extract_all(content, F.lit(RECORD), F.lit(0))


def split_fields(record: Column) -> Column:
    """The fields of a record, without the quotes around them."""
    fields = F.regexp_extract_all(F.concat(F.lit(";"), F.regexp_replace(record, r"\n\z", "")), F.lit(f";({QUOTED}|[^;]*+)"), F.lit(1))
    return F.transform(fields, lambda field: F.when(
        field.startswith('"'), F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field))


def kind_of_file(name: Column) -> Column:
    """The landed kind named by a file's ending, NULL for any other file."""
    return F.coalesce(*[F.when(name.endswith(suffix), F.lit(kind)) for kind, suffix in SUFFIX.items()])


def _header() -> Column:
    return F.coalesce(*[F.when(F.col("kind") == kind, F.array(*map(F.lit, names)))
                        for kind, names in HEADERS.items()])


def _field(record: Column, name: str) -> Column:
    """The record's field under the header ``name``, NULL if its kind lacks that or it is empty."""
    position = F.array_position(_header(), F.lit(name)).cast("int")
    return F.nullif(F.get(record, position - 1), F.lit(""))


def _is_bad_number(text: Column) -> Column:
    whole = text.rlike(r"\A-?[0-9]+\z") & text.try_cast("long").isNotNull()
    return text.isNotNull() & ~whole


def judge_landings(files: DataFrame) -> DataFrame:
    """kind, source_file, loaded_at, content, records (header left out) and reason, one row per landing.

    ``files`` has source_file, loaded_at and content; rows equal in the first two are one landing.
    """
    texts = split_records(F.col("content"))
    landings = (files.dropDuplicates(["source_file", "loaded_at"])
                .select(kind_of_file(F.col("source_file")).alias("kind"), "source_file", "loaded_at", "content",
                        F.transform(texts, split_fields).alias("all"),
                        F.aggregate(texts, F.lit(0), lambda read, text: read + F.length(text)).alias("read")))
    records = F.slice("all", 2, F.greatest(F.size("all"), F.lit(1)))
    reason = (F.when(F.coalesce(F.col("content"), F.lit("")) == "", "empty")
              .when(~F.get("all", F.lit(0)).eqNullSafe(_header()), "bad_header")
              .when((F.col("read") < F.length("content")) | F.exists(records, lambda r: F.size(r) != F.size(_header())), "bad_record")
              .when(F.exists(records, lambda r: _is_bad_number(_field(r, "value")) | _is_bad_number(_field(r, "date"))),
                    "bad_number"))
    return landings.select("kind", "source_file", "loaded_at", "content", records.alias("records"),
                           reason.alias("reason"))


def newest_landings(landings: DataFrame) -> DataFrame:
    """The latest landing of each file; one that holds only a header replaces earlier ones too."""
    return landings.groupBy("kind", "source_file").agg(F.max("loaded_at").alias("loaded_at"),
                                                       F.max_by("records", "loaded_at").alias("records"))


def records_of(landings: DataFrame) -> DataFrame:
    """One row per record of sound landings, in the layout `RECORDS`; texts stay exactly as written."""
    rows = landings.select("kind", "source_file", "loaded_at", F.explode("records").alias("record"))
    fields = [F.col(f.name) if f.name in rows.columns
              else _field(F.col("record"), f.name).cast(f.dataType).alias(f.name) for f in RECORDS.fields]
    return rows.select(*fields)
