"""Fences by month, drift, weights, level changes and nearby accidents against plain versions."""

import datetime as dt
import math
import pathlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadprep.operators import drift, nearby, series, upsert, weights
from roadprep.plans import fences, jobs
from roadprep.sources.tables import FEED_SCHEMA
from roadprep.streaming.feed import run_reporting_alarms


def test_fences_follow_months_in_any_order(spark, tmp_path):
    draw = random.Random(1)
    months = [None, *(dt.date(2020, m, 1) for m in (1, 2, 4))]
    rows = [(month, draw.choice([None, math.nan, *(float(draw.randint(0, 300)) for _ in range(20))]))
            for month in months for _ in range(1500)]

    def add(some):
        fences.add_months(spark.createDataFrame([row for row in rows if row[0] in some], "month date, speed double"),
                          F.col("month"), str(tmp_path / "store"), ("speed",))

    add(months[3:])
    add(months[:2])
    add(months[2:3])
    found = [fences.fences_by_month(spark, str(tmp_path / "store")).orderBy("as_of_month").collect()]
    add(months[1:3])
    found.append(fences.fences_by_month(spark, str(tmp_path / "store")).orderBy("as_of_month").collect())
    for result in found:
        assert [r.as_of_month for r in result] == months[1:]
        for r in result:
            values = np.sort([v for m, v in rows if (m is None or m <= r.as_of_month) and v is not None and v == v])
            assert r.n_values == len(values)
            for part, quartile in ((0.25, r.q1), (0.75, r.q3)):
                ranks = np.searchsorted(values, quartile), np.searchsorted(values, quartile, "right")
                assert ranks[0] - 0.01 * len(values) <= part * len(values) <= ranks[1] + 0.01 * len(values)
            assert r.upper_fence == r.q3 + 1.5 * (r.q3 - r.q1)


def test_drift(spark):
    old, new = ["a", "a", "b", None], [(1, "a"), (1, "c"), (1, None), (2, "c"), (3, "a"), (3, "a"), (3, "b"), (3, None)]
    found = {r.month: r for r in drift.value_drift(
        spark.createDataFrame([(v,) for v in old], "v string"), spark.createDataFrame(new, "m int, v string"),
        F.col("m"), {"v": F.col("v")}).collect()}
    for month in (1, 2, 3):
        p, q = Counter(old), Counter(v for m, v in new if m == month)
        expected = 0.0
        for value in p | q:
            a, b = p[value] / len(old), q[value] / q.total()
            expected += sum(x * math.log2(2 * x / (a + b)) for x in (a, b) if x) / 2
        assert found[month].divergence == pytest.approx(expected, abs=1e-12)
        assert (found[month].n_messages, found[month].n_unseen) == (q.total(), q["c"])


def test_weights_balance_one_column_and_keep_the_others(spark):
    draw = random.Random(2)
    rows = [(draw.choice("xxxxxyyz"), draw.choice("ab"), draw.choice([1, 2, 2, None])) for _ in range(900)]
    table = spark.createDataFrame(rows, "label string, road string, part int")
    kept = {"road": F.col("road"), "part": F.col("part")}
    found = {tuple(r)[:3]: r for r in weights.balancing_weights(table, "label", kept).collect()}
    assert {cell: r.n_rows for cell, r in found.items()} == Counter(rows)
    for place, goals in enumerate(({label: 300 for label in "xyz"}, Counter(r[1] for r in rows), Counter(r[2] for r in rows))):
        totals = defaultdict(float)
        for cell, r in found.items():
            totals[cell[place]] += r.n_rows * r.weight
        assert totals == pytest.approx(dict(goals), rel=1e-6)
    ratios = {(road, part): found["x", road, part].weight / found["y", road, part].weight for road in "ab" for part in (1, 2, None)}
    assert max(ratios.values()) == pytest.approx(min(ratios.values()))
    with pytest.raises(ValueError, match="no weights"):
        weights.balancing_weights(spark.createDataFrame([("x", "a", 1), ("y", "b", 1), ("y", "b", 1)], table.schema), "label", kept)
    assert weights.balancing_weights(table.limit(0), "label", kept).count() == 0


def test_level_changes(spark):
    def month(i):
        return dt.date(2015 + i // 12, i % 12 + 1, 1)

    draw = np.random.default_rng(3)
    counts = {"steady": [20] * 30, "jump": [*draw.poisson(10, 14), *draw.poisson(40, 16)], "late": [0] * 25 + [9] * 5}
    rows = [(name, month(i), int(n)) for name, values in counts.items() for i, n in enumerate(values) if n]
    found = series.level_runs(spark.createDataFrame(rows, "k string, month date, n long"), "k").orderBy("k", "first_month").collect()
    runs = {name: [(r.first_month, r.last_month, r.n) for r in found if r.k == name] for name in counts}
    assert runs["steady"] == [(month(0), month(29), 600)]
    assert runs["jump"] == [(month(0), month(13), sum(counts["jump"][:14])), (month(14), month(29), sum(counts["jump"][14:]))]
    assert runs["late"] == [(month(0), month(24), 0), (month(25), month(29), 45)]

    def price(values, size):
        total = sum(values)
        return math.log(size) - (total * math.log(total / len(values)) if total else 0)

    for _ in range(20):
        values = draw.poisson(draw.choice([1, 3, 9], 8)).tolist()
        cuts = [[0, *(i for i in range(1, 8) if mask >> i & 1), 8] for mask in range(0, 256, 2)]
        least = min(sum(price(values[a:b], 8) for a, b in zip(cut, cut[1:])) for cut in cuts)
        best = [*series.best_cuts(np.array(values, float)), 8]
        assert sum(price(values[a:b], 8) for a, b in zip(best, best[1:])) == pytest.approx(least, abs=1e-8)


@pytest.fixture(scope="module")
def places():
    """Made-up accidents on a small stretch of grid, some reported twice."""
    draw = random.Random(7)
    centres = [(draw.randint(-9000, 9000), draw.randint(-9000, 9000)) for _ in range(12)]
    rows = []
    for i in range(260):
        x, y = draw.choice(centres)
        spread = draw.choice([200, 900, 2500])
        for _ in range(draw.choice([1, 1, 1, 2])):
            rows.append((f"k{i}", dt.date(2018, 1, 1) + dt.timedelta(draw.randint(0, 900)), x + draw.randint(-spread, spread),
                         y + draw.randint(-spread, spread), draw.random() < 0.2))
    return rows + [("edge", dt.date(2019, 1, 1), 50_000, 0, True), ("edge2", dt.date(2020, 1, 1), 51_000, 0, False)]


def close(a, b):
    return (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 1_000_000


def test_earlier_accidents_nearby(spark, places):
    found = nearby.earlier_nearby(spark.createDataFrame(places, "key string, day date, east long, north long, severe boolean"))
    expected = []
    for a in places:
        before = [b for b in places if b[0] != a[0] and 1 <= (a[1] - b[1]).days <= 365 and close(a, b)]
        expected.append((*a[:4], len({b[0] for b in before}), len({b[0] for b in before if b[4]})))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(row[0] == "edge2" and row[4:] == (1, 1) for row in expected)


def test_nearby_pairs_are_added_up_before_they_are_shuffled(spark, capsys):
    """Of 300 accidents at one spot all pairs meet, but only a few numbers for each accident move on."""
    reports = spark.createDataFrame([(f"k{i}", dt.date(2020, 1, 1) + dt.timedelta(i), 500, 500, True) for i in range(300)],
                                    "key string, day date, east long, north long, severe boolean")
    found = nearby.earlier_nearby(reports)
    assert sorted(r.n_earlier for r in found.collect()) == list(range(300))
    found.explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("other#" in line for line in shuffled)


def test_clusters_equal_a_plain_version(spark, places):
    rows = [(key, x, y, fatal) for key, _, x, y, fatal in places]
    found = nearby.dense_clusters(spark.createDataFrame(rows + rows[:50], "key string, east long, north long, fatal boolean"))
    spots = {(x, y) for _, x, y, _ in rows}
    near = {a: [b for b in spots if (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 1_000_000] for a in spots}
    at = defaultdict(set)
    for row in rows:
        at[row[1:3]].add(row)
    dense = {a for a in spots if len({row[0] for b in near[a] for row in at[b]}) >= 5}
    expected, left = [], set(dense)
    while left:
        group, open_ = set(), [min(left)]
        while open_:
            spot = open_.pop()
            if spot not in group:
                group.add(spot)
                open_ += [b for b in near[spot] if b in dense]
        left -= group
        members = {row for a in group for b in near[a] for row in at[b]}
        expected.append((*min(group), len({row[0] for row in members}), len({row[0] for row in members if row[3]})))
    assert len(expected) > 3 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_stopped_merge_keeps_earlier_feeds(spark, tables_small, tmp_path, monkeypatch):
    output = str(tmp_path / "accidents")
    whole = jobs.feed(spark, tables_small)
    middle = whole.agg(F.percentile("feed_seq", 0.5)).first()[0]
    first, second = whole.where(F.col("feed_seq") <= middle), whole.where(F.col("feed_seq") > middle)
    monkeypatch.setattr(jobs, "feed", lambda *_: first)
    jobs.merge_feed_into_accidents(spark, tables_small, output)
    monkeypatch.setattr(jobs, "feed", lambda *_: second)
    write = DataFrameWriter.parquet

    def stopped(writer, path, *args, **options):
        write(writer, path, *args, **options)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.merge_feed_into_accidents(spark, tables_small, output)
    merged = jobs.merge_feed_into_accidents(spark, tables_small, output)
    expected = upsert.merge_latest(jobs.records(spark, tables_small), upsert.latest_per_key(whole)).drop("updated_seq")
    assert merged.count() == expected.count() and merged.exceptAll(expected).count() == 0


def test_alarms_follow_the_stream_through_restarts(spark, tmp_path):
    draw, landing = np.random.default_rng(5), str(tmp_path / "landing")
    months = [dt.date(2018 + i // 12, i % 12 + 1, 1) for i in range(30)]
    counts = {"steady": [6] * 30, "silent": [8] * 20 + [0] * 10, "jumps": [3] * 25 + [20, *[3] * 4], "new": [0] * 22 + [9] * 8}
    rows = [(name, month) for name, values in counts.items() for month, n in zip(months, values) for _ in range(n)]
    order = draw.permutation(len(rows))
    messages = [(int(seq), dt.datetime.combine(rows[seq][1], dt.time(5)), f" {rows[seq][0]}") for seq in [*order, *order[:40]]]
    table = spark.createDataFrame(messages, "feed_seq long, received_at timestamp, police_force string")
    table = table.select(*(F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA))
    for part in (0, 1):
        table.where(F.col("feed_seq") % 2 == part).repartition(3).write.mode("append").parquet(landing)
        found = run_reporting_alarms(spark, landing, str(tmp_path / "alarms"), str(tmp_path / "state"), files_per_batch=1)
    expected = []
    for name, values in counts.items():
        first = next(i for i, n in enumerate(values) if n)
        for i in range(first + 12, 29):
            mean = sum(values[i - 12:i]) / 12
            if abs(values[i] ** 0.5 - mean ** 0.5) > 1.5:
                expected.append((name, months[i], values[i], mean, "drop" if values[i] < mean else "jump"))
    assert {row[0] for row in expected} == {"silent", "jumps"}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_consolidation_takes_each_row_once(spark, tables_small, tmp_path):
    rows = jobs.records(spark, tables_small).where("special_conditions_at_site not like '%\"%'").limit(30).toPandas().convert_dtypes()
    rows["accident_index"] = [f"new{i}" for i in range(len(rows))]
    header = {"accident_date": "Date", "accident_time": "Time", "accident_year": "Year", "local_authority_district":
              "Local_Authority_(District)", "local_authority_highway": "Local_Authority_(Highway)"}
    for folder, names, part in (("own", {}, rows[:20]), ("original", header, rows[10:])):
        (tmp_path / folder).mkdir()
        part.rename(columns=lambda name: names.get(name, name.title() if names else name)).to_csv(tmp_path / folder / "a.csv", index=False)
    arguments = (spark, tables_small, str(tmp_path / "own"), str(tmp_path / "original"), str(tmp_path / "out"))
    first = jobs.consolidate_accidents(*arguments)
    known = jobs.merge_feed_into_accidents(spark, tables_small).distinct()
    assert first.where("accident_index like 'new%'").count() == 30
    assert first.count() == known.count() + 30 and first.distinct().count() == first.count()
    again = jobs.consolidate_accidents(*arguments)
    assert again.exceptAll(first).count() == 0 and again.count() == first.count()
