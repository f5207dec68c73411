"""Jobs whose answers are bounded rather than fixed, and laws that tie
jobs together."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from pagepulse.plans import events as EV
from pagepulse.plans import lookups


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_sketches_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    est = EV.approx_domain_page_counts(spark, root).toPandas()
    exact = lookups.all_domain_page_counts(spark, root).toPandas()
    both = exact.merge(est, on="domain", how="outer")
    assert both.notna().all().all()
    assert ((both.est_articles - both.num_articles).abs() <= 0.05 * both.num_articles).all()
    users = EV.approx_active_users_per_hour(spark, root).toPandas()
    exact_users = (EV.load_page_events(spark, root).groupBy("hour_start")
                   .agg(F.countDistinct("user_id").alias("n")).toPandas())
    joined = exact_users.merge(users, on="hour_start", how="outer")
    assert joined.notna().all().all()
    assert ((joined.est_users - joined.n).abs() <= 0.05 * joined.n).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_against_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    events = EV.load_page_events(spark, root).select("user_id").toPandas()
    counts = events.user_id.value_counts()
    total = len(events)
    got = EV.heavy_hitter_users(spark, root).toPandas().set_index("user_id").est_events
    must = set(counts[counts >= 0.01 * total].index)
    may = set(counts[counts >= 0.009 * total].index)
    assert must <= set(got.index) <= may
    assert 1001 in set(got.index)
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.02 * counts[user]


def test_classifier_ranks_held_out_bots(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = EV.bot_account_classifier(spark, root).toPandas()
    labels = (EV.load_page_events(spark, root).groupBy("user_id")
              .agg(F.max(F.struct("event_ts", "message_id", "user_is_bot"))["user_is_bot"]
                   .alias("y")).toPandas())
    both = scores.merge(labels, on="user_id")
    assert len(both) == len(scores) == len(labels)
    assert both.bot_score.between(0, 1).all()
    assert (both.is_holdout == (both.user_id % 10 == 0)).all()
    held = both[both.is_holdout]
    pos, neg = held[held.y].bot_score.values, held[~held.y].bot_score.values
    assert len(pos) and len(neg)
    pairs = [(p > n) + 0.5 * (p == n) for p in pos for n in neg]
    assert sum(pairs) / len(pairs) >= 0.9
    again = EV.bot_account_classifier(spark, root).toPandas()
    pd.testing.assert_frame_equal(scores.sort_values("user_id").reset_index(drop=True),
                                  again.sort_values("user_id").reset_index(drop=True))


def test_ingest_of_rendered_records_round_trip(spark, data_dir):
    """Clean events, written out as flat records and cleaned again, come
    back unchanged."""
    root = f"{data_dir}/odd"
    events = EV.load_page_events(spark, root)
    records = events.select(
        "message_id", "event_ts", F.col("event_ts").alias("received_at"), "domain", "user_id",
        "user_name", "user_is_bot", "page_id", "page_title")
    from pagepulse.operators.cleaning import load_page_events
    assert sorted(rows_of(load_page_events(records)), key=repr) == sorted(rows_of(events), key=repr)


def test_order_and_repeats_change_nothing(spark, data_dir):
    """Cleaning is a function of the set of deliveries: shuffling the rows
    and repeating every one of them gives the same events."""
    from pagepulse.operators.cleaning import load_page_events
    from pagepulse.sources.tables import read_page_creations
    root = f"{data_dir}/odd"
    records = read_page_creations(spark, root)
    shuffled = records.unionByName(records).orderBy(F.rand(7)).repartition(5)
    assert sorted(rows_of(load_page_events(shuffled)), key=repr) == \
        sorted(rows_of(load_page_events(records)), key=repr)


def test_classifier_without_training_users(spark):
    """Made-up events of held-out users only: scores exist and are neutral."""
    from pagepulse.operators.classifier import bot_account_classifier
    rows = [(f"m{i}", dt.datetime(2024, 1, 1, i % 24, tzinfo=dt.timezone.utc), "en", 10 * i,
             f"User {i}", i % 2 == 0, i, f"T{i}") for i in range(1, 5)]
    events = spark.createDataFrame(
        rows, "message_id string, event_ts timestamp, domain string, user_id long, "
              "user_name string, user_is_bot boolean, page_id long, page_title string"
    ).withColumn("hour", F.hour("event_ts"))
    scores = bot_account_classifier(events).collect()
    assert len(scores) == 4 and all(r["is_holdout"] and r["bot_score"] == 0.5 for r in scores)
