"""Automated actors among made-up ones."""

import datetime as dt
import random

from tidewater.operators.behaviour import acting_patterns, agreement_with_names

START = dt.datetime(2024, 3, 1)


def test_schedules_and_sleepless_actors_are_told_from_people(spark):
    # Made-up events: a job every ten minutes with one long outage, an actor without nights, people by day, a newcomer.
    dice = random.Random(3)
    acts = [("nightly", START + dt.timedelta(minutes=10 * i + (3000 if i > 60 else 0), seconds=dice.randrange(20))) for i in range(120)]
    acts += [("helper[bot]", START + dt.timedelta(hours=4 * i / 2, minutes=dice.randrange(100))) for i in range(60)]
    acts += [(f"person-{p}", START + dt.timedelta(days=d, hours=8 + dice.random() * 10)) for p in range(5) for d in range(5) for _ in range(12)]
    acts += [("newcomer", START + dt.timedelta(minutes=i)) for i in range(5)] + [(None, START)]
    rows = [((login,), time.isoformat() + "Z") for login, time in acts] + [(("nightly",), "soon"), (None, None)]
    events = spark.createDataFrame(rows + rows[:40], "actor struct<login: string>, created_at string")
    found = acting_patterns(events)
    by = {r.actor_login: r for r in found.collect()}
    assert {login for login, r in by.items() if r.automated} == {"nightly", "helper[bot]"}
    assert by["nightly"].regular and not by["nightly"].restless and by["helper[bot]"].restless
    assert by["nightly"].gaps == 119 and by["newcomer"].gaps == 4 and None not in by
    assert tuple(agreement_with_names(found).first()) == (0.5, 1.0)


def test_no_events_give_no_actors(spark):
    found = acting_patterns(spark.createDataFrame([], "actor struct<login: string>, created_at string"))
    assert found.count() == 0 and tuple(agreement_with_names(found).first()) == (None, None)
