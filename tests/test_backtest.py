"""Severity models tested year by year."""

from collections import Counter

from pyspark.sql import functions as F

from roadprep.functions import date_from_text
from roadprep.plans import jobs, predict


def test_each_year_is_predicted_from_earlier_years_only(spark, tables_small):
    records = jobs.records(spark, tables_small)
    year = F.year(date_from_text(F.col("accident_date"), records.schema["accident_date"].dataType))
    known = records.where(year <= 2012)
    found = [{tuple(r)[:3]: r.n_accidents for r in predict.backtest_severity(df, trees=5).collect()} for df in (
        known, known.withColumn("accident_severity", F.when(year == 2012, "Slight").otherwise(F.col("accident_severity"))))]
    assert {key[0] for key in found[0]} == {2011, 2012} and len(found[0]) == 18
    assert {k: n for k, n in found[0].items() if k[0] == 2011} == {k: n for k, n in found[1].items() if k[0] == 2011}
    predicted = [Counter(), Counter()]
    for result, total in zip(found, predicted):
        for (tested, _, label), n in result.items():
            total[tested, label] += n
    labelled = known.where("accident_severity is not null")
    assert 0 < sum(found[0].values()) < labelled.count()
    assert sum(n for (tested, actual, _), n in found[1].items() if tested == 2012 and actual != "slight") == 0


def test_backtest_without_a_second_year(spark, tables_small):
    assert predict.backtest_severity(jobs.records(spark, tables_small).limit(0)).count() == 0
