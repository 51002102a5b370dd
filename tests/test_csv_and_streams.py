"""CSV round trips and the feed streams, on small files built here."""

import csv
import datetime as dt
import io
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadprep.plans import jobs
from roadprep.plans.ingest import ingest_accident_files
from roadprep.plans.saved_state import learn_state
from roadprep.session import Workspace, checkpoint_root
from roadprep.sources import csv as csv_io
from roadprep.sources.tables import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA, FEED_SCHEMA
from roadprep.streaming import feed as streams


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"roadprep-{prefix}-")


def test_lossy_sink_format(spark):
    df = spark.createDataFrame(
        [("a,b", 1, 30.0, dt.date(2020, 2, 1), dt.datetime(1970, 1, 1, 17, 42)),
         ("a\nb", None, float("nan"), None, None), ('a"b', 2, None, None, None), (None, 3, 1.5, None, None)],
        "s string, n int, d double, day date, t timestamp")
    out = os.path.join(fresh("sink"), "csv")
    csv_io.write_lossy_csv(df, out)
    csv_io.write_lossy_csv(df, out)
    lines = sorted(r.line for r in csv_io.read_lines(spark, out).collect())
    header = "s,n,d,day,t"
    assert lines.count(header) >= 1
    data = sorted(x for x in lines if x != header)
    assert data == sorted(["a;b,1,30.0,2020-02-01,1970-01-01 17:42:00.0", "a b,,NaN,,",
                           'a"b,2,,,', ",3,1.5,,"])


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_ingest_quarantines_malformed_records(spark):
    folder = fresh("csv")
    header = ",".join(ACCIDENT_COLUMNS)
    good = ["K1", "A", "1", "B", "2", "Slight", "None", "01/02/2020", "Monday", "1", "x", "y",
            "51.5", "Daylight", "D", "H", "10", "20", "-0.5", "", "1", "2", "p", "Force",
            "Dry", "Single carriageway", '"Roadworks\nlane, closed"', "30", "17:42", "Urban",
            "Fine", "2020", "No"]
    bad_value = list(good)
    bad_value[2] = "1.5"
    # Made-up records for the test: one good, one with a quoted line break and
    # a doubled quote, one cut short, one with an extra field, one bad number.
    quoted = list(good)
    quoted[0] = '"K2"'
    quoted[26] = '"Sign reads ""slow"""'
    records = [header, ",".join(good), ",".join(quoted), "K3,A,1", "", ",".join(good) + ",extra",
               ",".join(bad_value)]
    _write(os.path.join(folder, "a.csv"), "\n".join(records) + "\n")
    _write(os.path.join(folder, "b.csv"), "\r\n".join([header, ",".join(good)]) + "\r\n")
    typed, rejected = ingest_accident_files(spark, folder, fresh("ingested"))
    rows = typed.collect()
    assert sorted(r.accident_index for r in rows) == ["K1", "K1", "K2"]
    k1 = [r for r in rows if r.accident_index == "K1"]
    assert all(r.special_conditions_at_site == "Roadworks\nlane, closed" for r in k1)
    assert all(r.in_scotland == "No" for r in k1)
    assert [r for r in rows if r.accident_index == "K2"][0].special_conditions_at_site == 'Sign reads "slow"'
    assert all(r.lsoa_of_accident_location is None for r in rows)
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["bad_value", "field_count", "field_count"]
    assert {r.source_file for r in rows} == {"a.csv", "b.csv"}


def test_ingest_follows_mixed_line_ends_and_strict_numbers(spark):
    folder = fresh("mixed")
    good = ["K", *[""] * 26, "30", *[""] * 4, "No"]

    def record(speed, last="No"):
        return ",".join([*good[:27], speed, *good[28:32], last])

    # Made-up records for the test, under both line ends in one file.
    lines = [",".join(ACCIDENT_COLUMNS) + "\r\n", record("30") + "\r\n", "\r\n", record("NaN", '"No"') + "\r\n",
             record("1e1") + "\n", "\n", record("Infinity") + "\r\n", record("Inf") + "\n", record("30d") + "\r\n",
             record("40", '"a\r\nb"') + "\n", record("50") + "\r"]
    _write(os.path.join(folder, "a.csv"), "".join(lines))
    typed, rejected = ingest_accident_files(spark, folder, fresh("ingested"))
    found = sorted((str(r.speed_limit), r.in_scotland) for r in typed.collect())
    assert found == [("10.0", "No"), ("30.0", "No"), ("40.0", "a\r\nb"), ("50.0", "No"), ("nan", "No")]
    assert sorted(r.record for r in rejected.collect()) == sorted(map(record, ("Infinity", "Inf", "30d")))
    assert {r.in_scotland for r in csv_io.read_csv_inferred(spark, folder).collect()} == {"No", "a\r\nb"}


def test_one_file_is_read_in_blocks_whatever_its_quotes_hold(spark):
    draw, folder = random.Random(1), fresh("blocks")
    values = ["", "x", "a,b", "a\nb", 'say "hi"', "\n", "two\r\nlines", '"', ",\n,", '\n"\n']
    rows = [[str(i), *(draw.choice(values) for _ in range(5))] for i in range(400)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["id", *"abcde"], *rows])
    _write(os.path.join(folder, "a.csv"), text.getvalue())
    _write(os.path.join(folder, "b.csv"), "id,a,b,c,d,e\n")
    settings = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        headers, records = csv_io.read_records(spark, folder)
        assert spark.read.option("lineSep", "\n").text(folder).rdd.getNumPartitions() > 5
        assert csv_io.header_names(headers) == ["id", *"abcde"]
        found = [r[0] for r in records.select(csv_io.split_fields(F.col("record"))).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(found, key=lambda fields: int(fields[0])) == [[value or None for value in row] for row in rows]


def test_a_stray_quote_costs_only_its_record(spark):
    folder = fresh("stray")
    # Made-up records for the test; the second, third and last hold quotes that belong to no field.
    _write(os.path.join(folder, "a.csv"), 'k,v,w\n1,"a,b",x\n2,5" pipe,y\n3,"open,z\n4,"u"v,q\n5,"two\nlines",r\n6,,"last\n')
    found = sorted(map(tuple, csv_io.read_csv_inferred(spark, folder).collect()))
    assert found == [(1, "a,b", "x"), (2, '5" pipe', "y"), (3, '"open', "z"), (4, '"u"v', "q"),
                     (5, "two\nlines", "r"), (6, None, '"last')]


def test_columns_are_found_by_name(spark):
    schema = T.StructType().add("n", "integer").add("s", "string")
    for header, line in (("n,s", "1,x"), ("s,n", "x,1")):
        folder = fresh("names")
        _write(os.path.join(folder, "a.csv"), f"{header}\n{line}\n")
        headers, records = csv_io.read_records(spark, folder)
        assert csv_io.ingest_csv(records, schema, csv_io.header_names(headers)).first()[:2] == (1, "x")
    with pytest.raises(ValueError, match="declared columns"):
        csv_io.ingest_csv(records, schema, ["s", "other"])
    _write(os.path.join(folder, "b.csv"), "n,s\n")
    with pytest.raises(ValueError, match="different headers"):
        csv_io.read_csv_inferred(spark, folder)


def test_training_table_from_original_exports(spark, tables_small):
    names = {"accident_date": "Date", "accident_time": "Time", "accident_year": "Year",
             "local_authority_district": "Local_Authority_(District)",
             "local_authority_highway": "Local_Authority_(Highway)",
             "location_easting_osgr": "Location_Easting_OSGR", "location_northing_osgr": "Location_Northing_OSGR",
             "lsoa_of_accident_location": "LSOA_of_Accident_Location", "speed_limit": "Speed_limit",
             "day_of_week": "Day_of_Week", "urban_or_rural_area": "Urban_or_Rural_Area",
             "special_conditions_at_site": "Special_Conditions_at_Site", "number_of_vehicles": "Number_of_Vehicles",
             "number_of_casualties": "Number_of_Casualties"}
    header = [names.get(name, name.title()) for name in ACCIDENT_COLUMNS]
    rows = jobs.records(spark, tables_small).toPandas().convert_dtypes()
    folder, output = fresh("export"), fresh("training")
    rows.set_axis(header, axis=1).to_csv(os.path.join(folder, "a.csv"), index=False)
    table = jobs.training_table_from_csv(spark, folder, output)
    sizes = {r[0]: r[1] for r in table.groupBy("Accident_Severity").count().collect()}
    assert len(sizes) == 3 and len(set(sizes.values())) == 1
    assert {"Latitude", "Year", "Road_Type_idx", "High_Risk_Conditions"} <= set(table.columns)
    assert not {"Date", "Police_Force", "Local_Authority_(District)"} & set(table.columns)
    rows.drop(columns="accident_severity").to_csv(os.path.join(folder, "a.csv"), index=False)
    with pytest.raises(ValueError, match="Accident_Severity"):
        jobs.training_table_from_csv(spark, folder, output)


def test_inferred_read(spark):
    folder = fresh("inferred")
    _write(os.path.join(folder, "a.csv"), "x,y,z,big,flag,day,at,none\n1,2.5,NA,3,true,2020-02-01,2020-02-01,\n"
           "2,,b,30000000000,FALSE,2020-02-29,2020-02-01 17:42:00,\n3,7\n")
    df = csv_io.read_csv_inferred(spark, folder)
    assert [f.dataType.typeName() for f in df.schema.fields] == [
        "integer", "double", "string", "long", "boolean", "date", "timestamp", "string"]
    assert df.count() == 3


def _message(seq, received, key, severity="Slight", latitude="51.5"):
    values = {n: None for n in ACCIDENT_COLUMNS}
    values.update(accident_index=key, accident_severity=severity, latitude=latitude, longitude="-0.5",
                  speed_limit=30.0, number_of_vehicles=1, number_of_casualties=1, police_force="F",
                  accident_date="01/02/2020", accident_time="17:42", road_type="Roundabout")
    return (seq, received, *[values[n] for n in ACCIDENT_COLUMNS])


def _land(spark, folder, messages):
    spark.createDataFrame(messages, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_streams_resume_without_loss_or_repeats(spark):
    root = fresh("stream")
    landing, store_base = os.path.join(root, "landing"), os.path.join(root, "store")
    t0 = dt.datetime(2020, 1, 1, 12, 0)
    first = [_message(1, t0, "K1"), _message(2, t0, "K2", "Fatal"), _message(3, t0, "K3", latitude=None)]
    # A redelivered copy, a newer version of K1, and an older version of K2
    # that arrives late: made-up messages for the test.
    second = [_message(2, t0, "K2", "Fatal"), _message(4, t0 + dt.timedelta(days=2), "K1", "Serious"),
              _message(5, t0 - dt.timedelta(days=1), "K2", "Slight")]
    base = spark.createDataFrame([_message(0, t0, "K1")[2:], _message(0, t0, "K9")[2:]], ACCIDENT_SCHEMA)
    _land(spark, landing, first)
    args = dict(files_per_batch=1)
    clean_sink, clean_ck = os.path.join(root, "clean"), os.path.join(root, "clean_ck")
    counts_sink, counts_ck = os.path.join(root, "counts"), os.path.join(root, "counts_ck")
    store_ck = os.path.join(root, "store_ck")
    streams.run_clean_feed(spark, landing, clean_sink, clean_ck, **args)
    streams.run_class_counts(spark, landing, counts_sink, counts_ck, **args)
    streams.run_merge_feed(spark, base, landing, store_base, store_ck, **args)
    _land(spark, landing, second)
    cleaned = streams.run_clean_feed(spark, landing, clean_sink, clean_ck, **args)
    counts = streams.run_class_counts(spark, landing, counts_sink, counts_ck, **args)
    merged = streams.run_merge_feed(spark, base, landing, store_base, store_ck, **args)

    assert sorted(r.feed_seq for r in cleaned.collect()) == [1, 2, 4, 5]
    got = {(r.received_day, r.label): r.n_messages for r in counts.collect()}
    assert got == {(dt.date(2020, 1, 1), "slight"): 2, (dt.date(2020, 1, 1), "fatal"): 1,
                   (dt.date(2020, 1, 3), "serious"): 1, (dt.date(2019, 12, 31), "slight"): 1}
    current = {r.accident_index: r for r in merged.collect()}
    assert current["K1"].accident_severity == "Serious"
    assert current["K2"].accident_severity == "Fatal"
    assert current["K9"].updated_at is None and current["K3"].updated_at is not None
    assert merged.count() == 4
    compacted = streams.compact_store(spark, store_base, os.path.join(root, "store2"))
    assert sorted(map(str, compacted.collect())) == sorted(map(str, merged.collect()))


def _apply(spark, base, root):
    learn_state(base, f"{root}/state")
    streams.run_apply_state(spark, f"{root}/landing", f"{root}/state", f"{root}/sink", f"{root}/ck")


BEGINNINGS = {
    "applying": _apply,
    "merging": lambda spark, base, root: streams.run_merge_feed(spark, base, f"{root}/landing", f"{root}/store", f"{root}/ck"),
    "cleaning": lambda spark, base, root: streams.run_clean_feed(spark, f"{root}/landing", f"{root}/sink", f"{root}/ck"),
    "counts": lambda spark, base, root: streams.run_class_counts(spark, f"{root}/landing", f"{root}/sink", f"{root}/ck"),
    "alarms": lambda spark, base, root: streams.run_reporting_alarms(spark, f"{root}/landing", f"{root}/sink", f"{root}/ck"),
}


@pytest.mark.parametrize("stream", BEGINNINGS)
def test_a_stream_has_no_more_partitions_than_cores(spark, stream):
    root, cores = fresh("partitions"), spark.sparkContext.defaultParallelism
    _land(spark, f"{root}/landing", [_message(1, dt.datetime(2020, 1, 1), "K1")])      # made up for the test
    base = spark.createDataFrame([_message(0, dt.datetime(2020, 1, 1), "K1")[2:]], ACCIDENT_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        BEGINNINGS[stream](spark, base, root)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with open(f"{root}/ck/offsets/0") as log:
        assert json.loads(log.readlines()[1])["conf"]["spark.sql.shuffle.partitions"] == str(cores)


def test_apply_stored_state_to_messages(spark):
    fences = {"speed_limit": (0.0, 80.0), "number_of_vehicles": (-0.5, 3.5), "number_of_casualties": (-0.5, 3.5)}
    dictionary = spark.createDataFrame([("road_type", "roundabout", 0)], "column_name string, value string, index int")
    msg = spark.createDataFrame([_message(7, dt.datetime(2020, 1, 1), "K1")], FEED_SCHEMA)
    cleaned = streams.clean_messages(msg.withColumn("number_of_vehicles", F.lit(9)))
    out = streams.apply_state(cleaned, fences, dictionary).collect()[0]
    assert (out.speed_limit, out.number_of_vehicles, out.road_type_idx, out.weather_conditions_idx) == (30, 3, 0, None)


def test_learning_state_does_not_store_the_clean_table(spark, monkeypatch):
    stored, stage = [], Workspace.stage
    monkeypatch.setattr(Workspace, "stage", lambda self, df, name: stored.append(name) or stage(self, df, name))
    rows = [_message(0, None, key)[2:] for key in ("K1", "K2", "K2")]
    state = fresh("state")
    learn_state(spark.createDataFrame(rows, ACCIDENT_SCHEMA), f"{state}/learned")
    assert stored == ["deduplicated"]
    words = spark.read.parquet(f"{state}/learned/dictionary").where("column_name = 'road_type'").collect()
    assert [tuple(r) for r in words] == [("road_type", "roundabout", 0)]


def test_outputs_replace_only_earlier_outputs(spark):
    folder = fresh("foreign")
    _write(os.path.join(folder, "keep.txt"), "not written by Spark")
    df = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(ValueError):
        csv_io.write_lossy_csv(df, folder)
    assert os.path.exists(os.path.join(folder, "keep.txt"))


def test_a_rerun_replaces_what_a_stopped_write_left(spark):
    output = os.path.join(fresh("stopped"), "csv")
    failing = spark.range(5).select(F.when(F.col("id") < 4, "x").otherwise(F.raise_error(F.lit("stop"))).alias("s"))
    with pytest.raises(Exception, match="stop"):
        csv_io.write_lossy_csv(failing, output)
    os.makedirs(os.path.join(output, "_temporary", "0"), exist_ok=True)
    _write(os.path.join(output, "part-left-behind.csv"), "s\nold\n")
    csv_io.write_lossy_csv(spark.createDataFrame([("a",)], "s string"), output)
    assert [r.line for r in csv_io.written_data_lines(spark, output, ["s"]).collect()] == ["a"]


def test_streams_replay_a_batch_that_was_stopped(spark):
    root = fresh("replay")
    landing, noon = os.path.join(root, "landing"), dt.datetime(2020, 1, 1, 12)
    _land(spark, landing, [_message(1, noon, "K1"), _message(2, noon, "K2", "Fatal")])
    base = spark.createDataFrame([_message(0, noon, "K1")[2:]], ACCIDENT_SCHEMA)
    for run, sink, part in (
            (lambda: streams.run_merge_feed(spark, base, landing, f"{root}/store", f"{root}/ck"), "store", "changes/batch=0"),
            (lambda: streams.run_class_counts(spark, landing, f"{root}/counts", f"{root}/ck2"), "counts", "")):
        expected = sorted(map(str, run().collect()))
        # The batch is written but not committed, as after a stop: the commit goes, half the output stays.
        checkpoint = f"{root}/{'ck' if sink == 'store' else 'ck2'}/commits"
        for name in os.listdir(checkpoint):
            os.remove(os.path.join(checkpoint, name))
        written = os.path.join(root, sink, part)
        os.remove(os.path.join(written, "_SUCCESS"))
        os.makedirs(os.path.join(written, "_temporary"))
        assert sorted(map(str, run().collect())) == expected


def test_older_message_after_compaction_does_not_win(spark):
    root, noon = fresh("compact"), dt.datetime(2020, 1, 1, 12)
    base = spark.createDataFrame([_message(0, noon, "K1")[2:]], ACCIDENT_SCHEMA)
    _land(spark, f"{root}/one", [_message(5, noon, "K1", "Fatal")])
    streams.run_merge_feed(spark, base, f"{root}/one", f"{root}/store", f"{root}/ck")
    streams.compact_store(spark, f"{root}/store", f"{root}/compacted")
    _land(spark, f"{root}/two", [_message(4, noon, "K1", "Slight"), _message(9, noon - dt.timedelta(days=3), "K1")])
    current = streams.run_merge_feed(spark, base, f"{root}/two", f"{root}/compacted", f"{root}/ck2")
    assert [r.accident_severity for r in current.collect()] == ["Fatal"]


def test_jobs_leave_only_their_outputs(spark, tables_small):
    def kept():
        root = f"{checkpoint_root(spark).removeprefix('file:')}/roadprep"
        return set(os.listdir(root)) if os.path.isdir(root) else set()

    before, output = kept(), fresh("outputs")
    table = jobs.prepare_training_table(spark, tables_small, output)
    assert table.count() > 0 and kept() == before
    assert {name for name in os.listdir(output) if not name.startswith(".")} == {"csv", "reports", "table"}
