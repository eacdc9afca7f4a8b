"""Streaming jobs over lookup requests: answers, de-duplication and five-minute windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import instant_as_wall_clock, wall_clock_as_instant
from ..functions.text import strip_ws
from ..operators.lookup import answer, request_object, response_json, validate_requests
from ..operators.match import LOOKUP
from ..operators.match_index import refresh_index
from ..schema import REQUEST_SCHEMA, RESPONSE_SCHEMA
from ..sources.tables import temporary_tables
from .common import read_sink, read_stream, run_available, write_batch

WINDOW = "5 minutes"
WATERMARK = "3 hours"


def valid_body(body):
    """True when the body is a JSON object whose raw_address is a string with a non-blank character."""
    v = request_object(body)
    member = F.try_variant_get(v, "$.raw_address", "string")
    is_str = F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$.raw_address", "variant")) == "STRING",
                        F.lit(False))
    return is_str & F.coalesce(strip_ws(member) != "", F.lit(False))


def stream_dedupe(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Emit each request id once across micro-batches and restarts; count its deliveries.

    Emitted rows live in ``out/emitted`` (one folder per batch), delivery counts in
    ``out/deliveries``. A batch emits ids not present in earlier batches' output.
    """
    emitted, counts = f"{out}/emitted", f"{out}/deliveries"
    emitted_schema = T.StructType([T.StructField("request_id", T.StringType()),
                                   T.StructField("received_at", T.TimestampNTZType()),
                                   T.StructField("body", T.StringType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        grouped = batch.groupBy("request_id").agg(F.any_value("received_at").alias("received_at"),
                                                  F.any_value("body").alias("body"),
                                                  F.count(F.lit(1)).alias("n"))
        grouped = grouped.persist()
        write_batch(grouped.select("request_id", "n"), counts, batch_id)
        seen = read_sink(spark, emitted, emitted_schema, exclude_batch=batch_id).select("request_id")
        write_batch(grouped.join(seen, "request_id", "left_anti").select("request_id", "received_at", "body"),
                    emitted, batch_id)
        grouped.unpersist()

    stream = read_stream(spark, source, REQUEST_SCHEMA, max_files)
    run_available(stream.writeStream.foreachBatch(per_batch), f"{out}/checkpoint_dedupe")
    total = spark.read.parquet(counts).groupBy("request_id").agg(F.sum("n").alias("deliveries"))
    return spark.read.parquet(emitted).drop("batch").join(total, "request_id").select(
        "request_id", "received_at", "body", F.col("deliveries").cast("bigint"))


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Last written row per key across per-batch update folders (highest batch id wins)."""
    cols = [c for c in updates.columns if c not in keys and c != "batch"]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def stream_request_windows(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Distinct requests per five-minute arrival window and validity, with a three-hour watermark.

    Redeliveries are dropped with state bounded by the watermark. A window is appended to ``out/finished_windows`` once, when the
    watermark has passed it. Those of the last hours are still open when the stream stops; they are counted from the stored requests.
    """
    finished = f"{out}/finished_windows"

    def requests_in(rows: DataFrame) -> DataFrame:
        # Event time must be a TIMESTAMP: the stored wall clock is read as UTC and converted back below.
        return rows.select("request_id", valid_body(F.col("body")).alias("valid"), wall_clock_as_instant("received_at").alias("_event"))

    def flat(counted: DataFrame) -> DataFrame:
        return counted.select(F.col("window.start").alias("_ws"), F.col("window.end").alias("_we"), "valid", "requests")

    counted = (requests_in(read_stream(spark, source, REQUEST_SCHEMA, max_files)).withWatermark("_event", WATERMARK)
               .dropDuplicates(["request_id", "_event"]).groupBy(F.window("_event", WINDOW), "valid").agg(F.count(F.lit(1)).alias("requests")))
    run_available(flat(counted).writeStream.outputMode("append").foreachBatch(lambda b, i: write_batch(b, finished, i)), f"{out}/checkpoint_windows")
    done = spark.read.parquet(finished).drop("batch")
    # One row: where the finished windows end.
    end = done.agg(F.coalesce(F.max("_we"), F.timestamp_seconds(F.lit(0))).alias("_end"))
    stored_requests = requests_in(spark.read.schema(REQUEST_SCHEMA).parquet(source)).join(F.broadcast(end), F.col("_event") >= F.col("_end"))
    still_open = flat(stored_requests.groupBy(F.window("_event", WINDOW), "valid").agg(F.count_distinct("request_id").alias("requests")))
    return done.unionByName(still_open).select(
        instant_as_wall_clock("_ws").alias("window_start"), instant_as_wall_clock("_we").alias("window_end"), "valid",
        F.col("requests").cast("bigint"))


def stream_lookups(spark: SparkSession, source: str, canonical: DataFrame, out: str,
                   max_files: int | None = None) -> DataFrame:
    """Answer each request once as it arrives: validate, parse, lookup waterfall, status code.

    Each micro-batch writes its answer rows and the JSON response bodies (``out/responses``). All of them read the
    match index in ``out/index``, which is brought up to date with the canonical list when the stream starts.
    """
    answers = f"{out}/answers"
    with temporary_tables(spark):
        index = refresh_index(spark, canonical, f"{out}/index")
    answer_schema = T.StructType([T.StructField("request_id", T.StringType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen = read_sink(spark, answers, answer_schema, exclude_batch=batch_id).select("request_id")
        fresh = batch.join(seen, "request_id", "left_anti")
        with temporary_tables(spark):
            write_batch(answer(validate_requests(fresh), None, LOOKUP, index=index), answers, batch_id)
        write_batch(response_json(spark.read.parquet(f"{answers}/batch={batch_id}")), f"{out}/responses", batch_id)

    stream = read_stream(spark, source, REQUEST_SCHEMA, max_files)
    run_available(stream.writeStream.foreachBatch(per_batch), f"{out}/checkpoint_answers")
    return spark.read.parquet(answers).drop("batch")


def stream_status_windows(spark: SparkSession, answers_dir: str, out: str) -> DataFrame:
    """Lookup answers per five-minute window by status code and match type (a second stream on the answers)."""
    updates = f"{out}/status_updates"
    schema = spark.read.parquet(answers_dir).schema
    stream = spark.readStream.schema(schema).parquet(answers_dir)
    counted = (stream.withColumn("_event", wall_clock_as_instant("received_at"))
               .withWatermark("_event", WATERMARK)
               # An answer batch that is written again after a failure has the same requests.
               .dropDuplicates(["request_id", "_event"])
               .withColumn("match_type", F.col("match.match_type"))
               .groupBy(F.window("_event", WINDOW), "status_code", "match_type")
               .agg(F.count(F.lit(1)).alias("answers")))
    flat = counted.select(F.col("window.start").alias("_ws"), F.col("window.end").alias("_we"),
                          "status_code", "match_type", "answers")
    run_available(flat.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, updates, i)), f"{out}/checkpoint_status")
    return latest_per_key(spark.read.parquet(updates), ["_ws", "status_code", "match_type"]).select(
        instant_as_wall_clock("_ws").alias("window_start"), instant_as_wall_clock("_we").alias("window_end"),
        "status_code", "match_type", F.col("answers").cast("bigint"))


def stream_latency_windows(spark: SparkSession, requests: str, responses: str, out: str,
                           max_files: int | None = None) -> DataFrame:
    """Per five-minute window of arrival: requests, how many got an answer, and how long those waited.

    Requests and responses arrive in any order and however late, so no state with a watermark holds them:
    each micro-batch writes its earliest time per request id, and the windows are counted from those tables.
    The first answer counts. Responses without a request are left out.
    """
    def earliest(source: str, schema: T.StructType, time: str) -> DataFrame:
        sink = f"{out}/{time}"

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch.groupBy("request_id").agg(F.min(time).alias(time)), sink, batch_id)

        run_available(read_stream(spark, source, schema, max_files).writeStream.foreachBatch(per_batch), f"{out}/checkpoint_{time}")
        return read_sink(spark, sink, schema).groupBy("request_id").agg(F.min(time).alias(time))

    asked = earliest(requests, REQUEST_SCHEMA, "received_at")
    answered = earliest(responses, RESPONSE_SCHEMA, "responded_at")
    waited = asked.join(answered, "request_id", "left").withColumn(
        "seconds", F.expr("timestampdiff(MICROSECOND, received_at, responded_at)") / F.lit(1e6))
    arrival = F.window(wall_clock_as_instant("received_at"), WINDOW)
    return waited.groupBy(arrival.alias("window")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("seconds").alias("answered"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("p50_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds)").alias("p95_seconds"),
        F.max("seconds").alias("max_seconds")).select("*", F.col("window.start").alias("_ws"), F.col("window.end").alias("_we")).select(
            instant_as_wall_clock("_ws").alias("window_start"), instant_as_wall_clock("_we").alias("window_end"),
            "requests", "answered", "p50_seconds", "p95_seconds", "max_seconds")
