"""JSON page payloads: shape, records and keys, parsed on the executors.

A landed page body is either a bare JSON array of flat objects or an object
that wraps the array as ``{"results": [...], ...}``. Parsing goes through
``array<map<string,string>>`` rather than ``spark.read.json`` with a schema:
keys keep the case they were sent in, values stay text exactly as sent (JSON
null stays null), and a truncated page is detected instead of becoming an
all-null row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS_TYPE = "array<map<string,string>>"
_WRAPPED_TYPE = "struct<results:array<map<string,string>>,_corrupt_record:string>"

SHAPE_ARRAY = "array"
SHAPE_WRAPPED = "wrapped"
SHAPE_OTHER = "other"
SHAPE_INVALID = "invalid"


def _shape(b: Column, is_array: Column) -> Column:
    """Shape of the body ``b``, given its ``_first`` character, its ``_obj`` and whether it is known to be an array."""
    # Readers stop after the first value; inside brackets, anything that follows it shows.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1, F.lit(False))
    obj_corrupt = F.col("_obj._corrupt_record")
    return (F.when(~alone, SHAPE_INVALID)
            .when(is_array, SHAPE_ARRAY)
            .when(F.col("_first") == "[",
                  F.when(F.json_array_length(b).isNotNull(), SHAPE_ARRAY).otherwise(SHAPE_INVALID))
            .when(F.col("_first") == "{",
                  F.when(obj_corrupt.isNull() & F.col("_obj.results").isNotNull(), SHAPE_WRAPPED)
                  .when(obj_corrupt.isNull(), SHAPE_OTHER)
                  .when(F.from_json(b, "map<string,string>").isNotNull(), SHAPE_OTHER)
                  .otherwise(SHAPE_INVALID))
            .when(F.get_json_object(b, "$").isNotNull(), SHAPE_OTHER)
            .otherwise(SHAPE_INVALID))


def _first_and_object(pages: DataFrame, b: Column) -> DataFrame:
    return (pages.withColumn("_first", F.substring(F.ltrim(b), 1, 1))
            .withColumn("_obj", F.when(F.col("_first") == "{", F.from_json(b, _WRAPPED_TYPE))))


def count_records(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``shape`` and ``record_count`` as :func:`parse_pages` does, without making the records of arrays."""
    b = F.col(body)
    # A single whole value that starts with a bracket is an array.
    counted = _first_and_object(pages, b).withColumn("shape", _shape(b, F.col("_first") == "["))
    count = (F.when(F.col("shape") == SHAPE_ARRAY, F.json_array_length(b))
             .when(F.col("shape") == SHAPE_WRAPPED, F.size("_obj.results"))
             .when(F.col("shape") == SHAPE_OTHER, F.lit(0)))
    return counted.withColumn("record_count", count.cast("bigint")).drop("_first", "_obj")


def parse_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``shape``, ``records`` and ``record_count`` to a frame of page bodies.

    ``shape`` is 'array', 'wrapped' (an object with a 'results' array),
    'other' (any other valid JSON) or 'invalid'. ``records`` is the array of
    records with keys as sent: the array's elements, the 'results' elements,
    empty for 'other', null for 'invalid'. ``record_count`` is its size, null
    for 'invalid'.
    """
    b = F.col(body)
    staged = _first_and_object(pages, b).withColumn(
        "_arr", F.when(F.col("_first") == "[", F.from_json(b, RECORDS_TYPE)))
    empty = F.array().cast(RECORDS_TYPE)
    with_shape = staged.withColumn("shape", _shape(b, F.col("_arr").isNotNull()))
    records = (F.when(F.col("shape") == SHAPE_ARRAY,
                      F.coalesce(F.col("_arr"), F.array_repeat(F.lit(None).cast("map<string,string>"),
                                                               F.coalesce(F.json_array_length(b), F.lit(0)))))
               .when(F.col("shape") == SHAPE_WRAPPED, F.col("_obj.results"))
               .when(F.col("shape") == SHAPE_OTHER, empty))
    return (with_shape.withColumn("records", records)
            .withColumn("record_count", F.size("records").cast("bigint"))
            .withColumn("record_count", F.when(F.col("records").isNotNull(), F.col("record_count")))
            .drop("_first", "_arr", "_obj"))


def lower_keys(record: Column | str) -> Column:
    """The record map with lower-cased keys, so 'DRG_Cd' and 'drg_cd' are one column.

    Of two spellings in one record the later one counts.
    """
    r = F.col(record) if isinstance(record, str) else record
    return F.transform_keys(r, lambda k, _v: F.lower(k))


def page_keys(records: Column | str) -> Column:
    """Distinct lower-cased keys of a page's records, in order of first appearance."""
    r = F.col(records) if isinstance(records, str) else records
    return F.array_distinct(F.flatten(F.transform(
        r, lambda rec: F.transform(F.coalesce(F.map_keys(rec), F.array().cast("array<string>")),
                                   lambda k: F.lower(k)))))


def file_name(path: Column | str) -> Column:
    """Last part of a slash-separated path: the page file name."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def records_or_fail(records: Column | str, condition: Column, message: Column) -> Column:
    """``records``, or a job failure with ``message`` where ``condition`` holds.

    The check is part of the projection that builds the records, so the
    optimizer cannot move it (and with it the JSON parse) elsewhere.
    """
    r = F.col(records) if isinstance(records, str) else records
    return F.when(condition, F.raise_error(message).cast(RECORDS_TYPE)).otherwise(r)


def explode_records(df: DataFrame, records: str = "records") -> DataFrame:
    """One row per record with ``record_no`` and ``record``; pages without records give none.

    ``posexplode_outer`` is used on purpose: the plain generator makes the
    optimizer infer a ``size(records) > 0`` filter and push it below the
    projections that parse the pages, which would parse every page again.
    """
    cols = [c for c in df.columns if c != records]
    exploded = df.select(*cols, F.posexplode_outer(records).alias("record_no", "record"))
    return exploded.where(F.col("record_no").isNotNull())
