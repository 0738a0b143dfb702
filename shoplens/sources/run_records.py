"""Stored run records: one indented JSON object per file.

Bodies are parsed on the JVM with ``try_parse_json`` into VARIANT values and
cast field by field to the record schema, so a truncated body, a non-object
or a field of the wrong type gives NULL instead of failing the job. Bodies
that are not valid JSON objects are set aside, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTRY_ITEM = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)
CATEGORY_ITEM = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("master", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("wall_clock_sec", T.DoubleType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("effective_config", T.MapType(T.StringType(), T.StringType())),
        T.StructField("by_country", T.ArrayType(COUNTRY_ITEM)),
        T.StructField("by_category", T.ArrayType(CATEGORY_ITEM)),
    ]
)
SCALARS = {
    "mode": "string",
    "master": "string",
    "input": "string",
    "wall_clock_sec": "double",
    "total_rows": "bigint",
    "workload": "string",
    "run_seq": "bigint",
}


MEASURES = ["events", "unique_users", "revenue", "avg_price"]
#: All fields as text, to be cast later; JSON's own rules only, without the parser's leniencies.
TEXT_FIELDS = (
    ", ".join(f"{name} string" for name in SCALARS)
    + ", effective_config map<string,string>"
    + ", by_country array<struct<" + ",".join(f"{f.name}:string" for f in COUNTRY_ITEM) + ">>"
    + ", by_category array<struct<" + ",".join(f"{f.name}:string" for f in CATEGORY_ITEM) + ">>"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _get(v: Column, field: str, type_name: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", type_name)


def _last_values(pairs: Column) -> Column:
    """A map whose repeated keys are reduced to their last value."""
    keys = F.map_keys(pairs)
    later = F.reverse(keys)
    last = F.filter(F.map_entries(pairs), lambda e, i: F.array_position(later, e["key"]) == F.size(keys) - i)
    return F.map_from_entries(last)


def _with_repeated_names(body: Column) -> Column:
    """VARIANT of an object that repeats a field name, whose last value counts; NULL for invalid text.

    VARIANT values can't hold such an object, so its known fields are read by
    schema and written anew. As in :func:`classify_files`, only a single value
    is valid both in an array and in an object.
    """
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body map<string,string>", STRICT_JSON)
    fields = F.from_json(body, TEXT_FIELDS, STRICT_JSON)
    anew = F.to_json(fields.withField("effective_config", _last_values(fields["effective_config"])))
    return F.when((F.size(in_array) == 1) & in_object["body"].isNotNull(), F.try_parse_json(anew))


def classify_files(files: DataFrame) -> DataFrame:
    """Adds ``doc`` (parsed VARIANT or NULL) and ``is_record`` to (path, body) rows.

    A record is a path ending in '.json' whose body is one valid JSON object.
    The parser overlooks text after the first value, so the body is parsed as
    the only element of an array and as a field of an object: only a single
    value is valid in both places.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")))
    single = F.try_variant_get(in_array, "$[0]", "variant")
    doc = F.when(in_object.isNotNull(), single).otherwise(_with_repeated_names(F.col("body")))
    is_object = F.schema_of_variant(F.col("doc")).startswith("OBJECT")
    return files.withColumn("doc", doc).withColumn(
        "is_record", F.col("path").endswith(".json") & F.coalesce(is_object, F.lit(False))
    )


def _typed_fields(v: Column) -> list[Column]:
    country_type = T.ArrayType(COUNTRY_ITEM).simpleString()
    category_type = T.ArrayType(CATEGORY_ITEM).simpleString()
    return [
        *[_get(v, name, t).alias(name) for name, t in SCALARS.items()],
        _get(v, "effective_config", "map<string,string>").alias("effective_config"),
        _get(v, "by_country", country_type).alias("by_country"),
        _get(v, "by_category", category_type).alias("by_category"),
    ]


def records(files: DataFrame) -> DataFrame:
    """Typed run records from (path, body) rows; non-records give no row."""
    parsed = classify_files(files).where("is_record")
    return parsed.select("path", *_typed_fields(F.col("doc")))


def parsed_files(files: DataFrame) -> DataFrame:
    """Every (path, body) row with ``is_record`` and, for records, the typed fields."""
    c = classify_files(files)
    typed = [F.when(F.col("is_record"), f) for f in _typed_fields(F.col("doc"))]
    names = [*SCALARS, "effective_config", "by_country", "by_category"]
    return c.select("path", "body", "is_record", *[t.alias(n) for t, n in zip(typed, names)])


def stored_files(files: DataFrame, path: str) -> DataFrame:
    """Parses every (path, body) row once and stores it: records typed, all others with body and reason."""
    parsed = parsed_files(files).withColumns(
        {
            "body": F.when(~F.col("is_record"), F.col("body")),
            "reason": F.when(~F.col("is_record"), rejection_reason()),
        }
    )
    parsed.write.partitionBy("is_record").parquet(path)
    return files.sparkSession.read.schema(parsed.schema).parquet(path)


def rejection_reason() -> Column:
    return F.when(~F.col("path").endswith(".json"), "not_json_file").otherwise("invalid_body")


def rejected_files(files: DataFrame) -> DataFrame:
    """The (path, body) rows that are not run records, with the reason."""
    c = classify_files(files).where(~F.col("is_record"))
    return c.select("path", "body", rejection_reason().alias("reason"))


def record_workload(records_df: DataFrame) -> Column:
    """The record's 'workload' field, else the second part of its path, as in results/<workload>/<file>.

    In a shorter path it is the folder, and without one it is empty.
    """
    parts = F.split(F.col("path"), "/")
    return F.coalesce(F.col("workload"), F.get(parts, F.least(F.size(parts) - 2, F.lit(1))), F.lit(""))


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, body) rows for every file under a results folder, read whole.

    ``path`` is relative to ``folder`` so records keep the layout
    ``results/<workload>/<mode>_<epoch>.json`` they were stored under.
    """
    base = folder.rstrip("/")
    raw = spark.read.text(base, wholetext=True, recursiveFileLookup=True)
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(full, r"^.*?" + _regex_escape(base.split("://")[-1]) + "/", "")
    return raw.select(rel.alias("path"), F.col("value").alias("body"))


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "/" else ch for ch in text)


def unnest(records_df: DataFrame) -> DataFrame:
    """One row per record, dimension and key; a key repeated in one array keeps its last element.

    Both arrays are taken apart in one pass with their positions, and
    ``max_by(element, position)`` per (path, dimension, key) picks the last;
    the aggregate is partial per task, so records are never gathered whole.
    """
    def items(array: str, key: str) -> Column:
        def measures(e: Column) -> Column:
            mean = e["avg_price"] if array == "by_country" else F.lit(None).cast("double")
            return F.struct(*(e[c].alias(c) for c in MEASURES[:-1]), mean.alias("avg_price"))

        def item(e: Column, i: Column) -> Column:
            return F.struct(F.lit(key).alias("dimension"), i.alias("pos"), e[key].alias("group_key"), measures(e).alias("m"))

        return F.coalesce(F.transform(array, item), F.array())

    both = F.concat(items("by_country", "country"), items("by_category", "category"))
    last = records_df.select("path", F.inline(both)).groupBy("path", "dimension", "group_key").agg(
        F.max_by("m", "pos").alias("m")
    )
    return last.select(
        "path", "dimension", "group_key",
        *[F.col(f"m.{c}").alias(c) for c in MEASURES],
    )
