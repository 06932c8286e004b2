"""Reading raw collector hits from JSON lines.

A line holds one hit object or an array of hit objects (a batch request);
both shapes are parsed with a declared schema and exploded to one row per
hit.  The same reader works for a batch folder or a streaming landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.streaming.schemas import HITS

HIT_ARRAY = T.ArrayType(HITS)


def parse_hit_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Hits from JSON text lines; lines that are neither a hit nor an array of hits give no rows."""
    text = F.trim(F.col(text_col))
    as_array = F.when(text.startswith("["), F.from_json(text, HIT_ARRAY))
    as_one = F.when(text.startswith("{"), F.array(F.from_json(text, HITS)))
    return (lines.select(F.explode(F.coalesce(as_array, as_one)).alias("h"))
            .where(F.col("h").isNotNull()).select("h.*"))


def read_hits(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Hits from a folder of JSON-lines files, as a batch or a file stream."""
    reader = spark.readStream if streaming else spark.read
    return parse_hit_lines(reader.text(path))


#: A stored collector request, its hits still JSON text, and the hits that one request may hold.
REQUEST = "received_at string, headers map<string,string>, body string"
MOST_HITS = 500
_BODY = "array<struct<type:string,payload:" + HITS["payload"].dataType.simpleString() + ">>"


def split_requests(lines: DataFrame, text_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(hits, unreadable lines) of collector requests, one JSON object a line.

    A request has ``received_at``, ``headers`` and a ``body`` of one hit or an array of up to
    500. Hits aren't judged and keep their text as sent. Lines that are cut off, hold no such
    object or too many hits go to the second table with their text.
    """
    request = F.when(F.try_parse_json(text_col).isNotNull(), F.from_json(text_col, REQUEST))
    body = F.col("_request.body")
    listed = F.when(body.startswith("{"), F.concat(F.lit("["), body, F.lit("]"))).when(body.startswith("["), body)
    rows = lines.select(F.col(text_col).alias("line"), request.alias("_request")).withColumn("_hits", F.from_json(listed, _BODY))
    readable = F.coalesce(F.size("_hits") <= MOST_HITS, F.lit(False))
    hits = rows.where(readable).select("_request", F.explode("_hits").alias("_hit")).select(
        "_hit.type", F.col("_request.received_at").try_cast("timestamp").alias("received_at"), "_request.headers", "_hit.payload")
    return hits, rows.where(~readable).select("line")
