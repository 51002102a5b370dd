"""The accident feed as a Structured Streaming source.

Messages arrive as Parquet files in a landing folder and are read with the
declared feed schema. Redelivered messages (same ``feed_seq``) are dropped by
Spark's streaming deduplication, whose state lives in the query checkpoint;
the state keeps every ``feed_seq`` seen, since a copy may arrive any time
later (on a cluster, run with the RocksDB state store so that state sits on
disk). Every sink is exactly-once: the Parquet file sink commits through its
own log, and ``foreachBatch`` sinks overwrite a folder named after the batch
id, so a batch replayed after a restart rewrites the same result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadprep.functions import col
from roadprep.operators.encode import index_encode
from roadprep.operators.outliers import capped, fences_as_dict
from roadprep.operators.sample import label_of
from roadprep.operators.series import sudden_months
from roadprep.operators.upsert import UPDATED_AT, UPDATED_SEQ, latest_per_key, merge_latest
from roadprep.plans.clean import standardize, valid_rows
from roadprep.preset import ACCIDENTS, DATE_STD, TIME_STD, AccidentPreset
from roadprep.session import path_exists, replace_output
from roadprep.sources.tables import ACCIDENT_COLUMNS, FEED_SCHEMA

FEED_KEYS = ("feed_seq", "received_at")


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed messages, with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def distinct_messages(stream: DataFrame) -> DataFrame:
    """Drop redelivered messages: the first arrival of each ``feed_seq`` is kept."""
    return stream.dropDuplicates(["feed_seq"])


def clean_messages(df: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """The row rules of cleaning applied to each message on its own.

    Label required; text filled and trimmed; validity rules on the filled
    values; text lowercased; date and time parsed; measures cast to int. No key
    dedup and no capping, so amendments stay separate rows. Works on batch and
    streaming frames alike, as every rule is a per-row expression.
    """
    strings = [f.name for f in df.schema.fields
               if f.name in ACCIDENT_COLUMNS and f.dataType.typeName() == "string"]
    valid = valid_rows(df, preset)
    out = standardize(valid, strings, preset)
    return out.select(*FEED_KEYS, *[col(n) for n in ACCIDENT_COLUMNS], DATE_STD, TIME_STD)


def _run(spark: SparkSession, writer: DataStreamWriter, *sink: str) -> None:
    """Process what has landed and stop.

    Every partition of a stream costs each batch a task with state and output files of its own,
    however few rows it has. Spark neither merges partitions of a stream nor changes the number
    its checkpoint began with. So a stream begins with no more of them than the cluster has cores.
    """
    setting = "spark.sql.shuffle.partitions"
    partitions = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start(*sink)     # with a copy of the session's settings
    finally:
        spark.conf.set(setting, partitions)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_clean_feed(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                   files_per_batch: int | None = None, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Clean every new message once and append it to the ``sink`` table.

    Processes what has landed (``availableNow``) and stops; rerunning with the
    same checkpoint resumes after the last committed batch. Returns the sink
    table.
    """
    cleaned = clean_messages(distinct_messages(read_feed_stream(spark, landing, files_per_batch)), preset)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    _run(spark, writer, sink)
    return spark.read.parquet(sink)


def arrival_day(received_at) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(received_at) / F.lit(86_400_000_000)).cast("int"))


def run_class_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Running count of distinct messages per arrival day and severity class.

    The counts are streaming aggregation state in the checkpoint; each batch
    writes the full, small result table (days x classes) over the previous one,
    so a replayed batch leaves the same table. No message is dropped as late.
    """
    messages = distinct_messages(read_feed_stream(spark, landing, files_per_batch))
    counts = messages.groupBy(arrival_day(F.col("received_at")).alias("received_day"),
                              label_of(messages, preset.label).alias("label")).agg(
        F.count(F.lit(1)).alias("n_messages"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_output(batch.write, batch, sink)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    _run(spark, writer)
    return spark.read.parquet(sink)


def run_reporting_alarms(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Alarms for police forces that suddenly report far more or fewer accidents than before.

    Distinct messages per force and month of arrival are counted as streaming state. Each
    batch judges all months anew from these few counts and replaces the alarms in ``sink``,
    so a late message corrects its own month, and the result depends on neither batches nor
    restarts.
    """
    messages = distinct_messages(read_feed_stream(spark, landing, files_per_batch))
    counts = messages.groupBy(F.trim("police_force").alias("police_force"),
                              F.trunc(arrival_day(F.col("received_at")), "month").alias("month")).agg(F.count("*").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        alarms = sudden_months(batch, "police_force").withColumnRenamed("n", "n_messages")
        replace_output(alarms.write, alarms, sink)
        batch.unpersist()

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    _run(spark, writer)
    return spark.read.parquet(sink)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    if not path_exists(spark, path):
        return False
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def init_store(spark: SparkSession, base: DataFrame, store: str) -> None:
    """Write the starting table of an upsert store once; an existing store is kept."""
    if table_exists(spark, f"{store}/base"):
        return
    replace_output(base.write, base, f"{store}/base")


def read_store(spark: SparkSession, store: str, key: str = ACCIDENTS.key) -> DataFrame:
    """The current table of an upsert store: its base with every change applied.

    Changes are resolved newest-wins per key by (``received_at``, ``feed_seq``),
    also against versions already in the base, so the order in which batches were
    written does not matter, and an older message arriving later never wins.
    """
    return _current(spark, store, key).drop(UPDATED_SEQ)


def _current(spark: SparkSession, store: str, key: str) -> DataFrame:
    base, path = spark.read.parquet(f"{store}/base"), f"{store}/changes"
    changes = (spark.read.schema(FEED_SCHEMA).parquet(path) if table_exists(spark, path)
               else spark.createDataFrame([], FEED_SCHEMA))
    return merge_latest(base, latest_per_key(changes, key), key)


def compact_store(spark: SparkSession, store: str, target: str, key: str = ACCIDENTS.key) -> DataFrame:
    """Fold a store's change log into the base of a new store at ``target``.

    The current table is written once as the new base, with the version of each
    updated row; the old store is left as it is, so readers of it are never
    disturbed. Later streams continue on the new store with a fresh checkpoint.
    Returns the new store's table.
    """
    current = _current(spark, store, key)
    replace_output(current.write, current, f"{target}/base")
    return read_store(spark, target, key)


def run_merge_feed(spark: SparkSession, base: DataFrame, landing: str, store: str, checkpoint: str,
                   files_per_batch: int | None = None, key: str = ACCIDENTS.key) -> DataFrame:
    """Keep an accident table current by upserting streamed feed messages.

    Each micro-batch reduces its messages to the newest version per key and
    commits them to the store's change log under its batch id (rewritten
    whole on replay). Readers see the base table with all committed changes
    applied newest-wins per key; a write costs the batch, never the table.
    Returns the current table.
    """
    init_store(spark, base, store)

    def commit(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, key)
        replace_output(latest.write, latest, f"{store}/changes/batch={batch_id}")

    stream = read_feed_stream(spark, landing, files_per_batch)
    writer = (stream.writeStream.foreachBatch(commit)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    _run(spark, writer)
    return read_store(spark, store, key)


def save_state(fences: DataFrame, dictionary: DataFrame, folder: str) -> None:
    """Store learned fences and the category dictionary as tables."""
    replace_output(fences.write, fences, f"{folder}/fences")
    replace_output(dictionary.write, dictionary, f"{folder}/dictionary")


def apply_state(df: DataFrame, fences: dict, dictionary: DataFrame,
                preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Cap the measures to stored fences (then truncate) and encode categories.

    Nothing is learned from ``df``; works on streaming frames, since the fences
    are literals and the dictionary is a bounded lookup.
    """
    measures = {}
    for name in preset.capped_columns:
        low, high = fences.get(name, (None, None))
        measures[name] = capped(col(name).cast("double"), low, high).try_cast("int").alias(name)
    encoded = index_encode(df, dictionary, preset.category_columns)
    return encoded.select("feed_seq", *[measures[n] for n in preset.capped_columns],
                          *[f"{c}_idx" for c in preset.category_columns])


def run_apply_state(spark: SparkSession, landing: str, state: str, sink: str, checkpoint: str,
                    files_per_batch: int | None = None, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Clean arriving messages and apply the stored fences and dictionary to each batch."""
    fences = fences_as_dict(spark.read.parquet(f"{state}/fences"))
    dictionary = spark.read.parquet(f"{state}/dictionary")
    cleaned = clean_messages(distinct_messages(read_feed_stream(spark, landing, files_per_batch)), preset)
    applied = apply_state(cleaned, fences, dictionary, preset)
    writer = (applied.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    _run(spark, writer, sink)
    return spark.read.parquet(sink)
