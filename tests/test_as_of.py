"""Frames as of a moment equal the frame built from the rows landed by then."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators import as_of, ingest, panel
from panelcast.plans import jobs
from panelcast.sources.tables import Tables


def frame_from(t, before):
    """The modelling frame of all rows landed up to ``before``."""
    then = lambda rows: rows.filter(F.col("loaded_at") <= F.lit(before))
    return panel.modelling_frame(ingest.price_history(then(t.quote_rows)),
                                 panel.indicator_panel(ingest.indicator_history(then(t.indicator_obs), t.indicator_series)), t.entities)


def rows_of(df):
    return sorted(map(tuple, df.select("month", *panel.MEASURES).collect()))


def test_requests_see_only_earlier_downloads(spark, sf0001):
    t = Tables(spark, sf0001)
    prices = ingest.good_price_rows(t.quote_rows)
    busiest = prices.groupBy("symbol").agg(F.count_distinct("loaded_at").alias("n")).join(
        jobs.built_frame(t).select("symbol").distinct(), "symbol").orderBy(F.desc("n"), "symbol").first()
    loads = sorted(r[0] for r in prices.filter(F.col("symbol") == busiest.symbol).select("loaded_at").distinct().collect())
    second = dt.timedelta(seconds=1)
    moments = [loads[0] - second, loads[0], loads[len(loads) // 2] + second, loads[-1] + second, dt.datetime(2030, 1, 1), dt.datetime(2031, 1, 1)]
    requests = spark.createDataFrame([(i, busiest.symbol, m) for i, m in enumerate(moments)], "request_id long, symbol string, requested_at timestamp_ntz")
    found = as_of.frames_as_of(requests, prices, ingest.accepted_indicator_rows(t.indicator_obs, t.indicator_series), t.entities).persist()
    for i, moment in enumerate(moments):
        expected = frame_from(t, moment).filter(F.col("symbol") == busiest.symbol)
        assert rows_of(found.filter(F.col("request_id") == i)) == rows_of(expected)
    assert found.filter("request_id = 0").count() == 0 < found.filter("request_id = 4").count()


def test_later_downloads_change_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    requests = jobs.validated_requests(t).filter("status = 'ok'").select("request_id", "symbol").withColumn("requested_at", F.lit(dt.datetime(2024, 11, 1)))
    lines = ingest.accepted_indicator_rows(t.indicator_obs, t.indicator_series)
    prices = ingest.good_price_rows(t.quote_rows)
    # Made-up later revisions of every price and indicator.
    again = lambda rows, value: rows.unionByName(rows.withColumn("loaded_at", F.lit(dt.datetime(2024, 11, 2))).withColumn(value, F.col(value) + 1))
    before = as_of.frames_as_of(requests, prices, lines, t.entities)
    after = as_of.frames_as_of(requests, again(prices, "adjusted_close"), again(lines, "value"), t.entities)
    assert before.count() > 0 and before.exceptAll(after).count() == 0 == after.exceptAll(before).count()


def test_job_covers_the_valid_requests(spark, sf0001):
    found = jobs.request_time_frame(spark, sf0001)
    assert found.columns == ["request_id", "symbol", "month", *panel.MEASURES]
    assert found.groupBy("request_id", "month").count().filter("count > 1").count() == 0 < found.count()
