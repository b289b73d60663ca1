"""Jobs about people over several yearly files, against rows worked out by hand.  All records are invented."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cohortflow.functions.dates import cap
from cohortflow.operators import breaks, history, people, profile, traits
from cohortflow.operators.charges import charge_combinations
from cohortflow.operators.minimums import suggest_minimum_keys
from cohortflow.schemas import RECORD_TEXT_COLUMNS, RECORDS_SCHEMA
from cohortflow.sources import stores


def day(text):
    return dt.datetime.strptime(text, "%m/%d/%Y").date()


def records(spark, *rows):
    """Rows of ``record_id``, ``source_year`` and the columns that matter."""
    return spark.createDataFrame([(i, year, *[texts.get(c, "") for c in RECORD_TEXT_COLUMNS]) for i, year, texts in rows], RECORDS_SCHEMA)


def stay(start, left="", status="RELEASED", crime="THEFT", cls="D", current=None):
    return {
        "dateReceivedOriginal": start, "dateReceivedCurrent": current or start, "latestReleaseDate": left,
        "custodyStatus": status, "crime1": crime, "class1": cls,
    }


def test_people_inside_are_not_counted_as_released(spark):
    inside = "IN CUSTODY"
    table = records(
        spark,
        ("a", 2000, stay("1/1/2000", status=inside)),
        ("a", 2001, stay("1/1/2000", "1/31/2000")),  # the later file knows the release: 1 month
        ("b", 2001, stay("1/1/2001", "3/1/2001")),  # 59 days, 2 months
        ("c", 2020, stay("12/3/2020", status=inside)),  # 60 days until the snapshot, 2 months
        ("d", 2020, stay("1/1/2020", "6/1/2021")),  # a release after the snapshot: 397 days, 14 months
        ("e", 2020, stay("1/1/2019", "1/31/2020", crime="NO CRIME RECORD AVAIL")),
        ("f", 2020, stay("1/1/2019")),  # neither released nor in custody
        ("g", 2020, stay("1/1/2019", "1/31/2020", current="2/1/2019")),
        ("h", 2020, stay("2/1/2021", status=inside)),  # no full day yet
        ("i", 2010, stay("1/1/2010", "1/2/2010", cls="E")),
    )
    found = {(r.crime_type, r.months): r for r in people.censored_survival(people.observed_people(table)).collect()}
    assert {k: (r.released, r.at_risk) for k, r in found.items()} == {("THEFT|D", 1): (1, 4), ("THEFT|D", 2): (1, 3), ("THEFT|E", 1): (1, 1)}
    second = found["THEFT|D", 2]
    assert second.hazard == pytest.approx(1 / 3) and second.remaining == pytest.approx(0.5)
    assert second.low == pytest.approx(0.5 - 1.96 * 0.5 * math.sqrt(1 / 12 + 1 / 6))
    assert second.high == pytest.approx(0.99)
    assert tuple(found["THEFT|E", 1])[5:] == (0, 0, 0)


def test_a_minimum_that_lengthens_stays_gives_a_negative_z(spark):
    rows = [(f"x{i}", 2010, stay("1/1/2010", f"{i + 1}/15/2010", crime="LONG" if i > 2 else "SHORT")) for i in range(6)]
    minimums = spark.createDataFrame([("LONG|D", 2.0), ("SHORT|D", 0.0)], "CRIME string, MM double")
    found = people.compare_survival(people.observed_people(records(spark, *rows)), minimums).collect()
    assert len(found) == 1
    r = found[0]
    # One person leaves in each month; with a minimum are 3 of 6, 3 of 5, 3 of 4, then all.
    expected = 3 / 6 + 3 / 5 + 3 / 4 + 3
    variance = 1 / 4 + 6 / 25 + 3 / 16
    assert (r.crime_class, r.people_with, r.people_without, r.released_with) == ("D", 3, 3, 3)
    assert r.expected_with == pytest.approx(expected) and r.z == pytest.approx((3 - expected) / math.sqrt(variance))


def spells(table):
    return {(r.record_id, r.start_date): (r.end_date, r.days_outside) for r in history.custody_spells(table).collect()}


def test_stays_join_into_spells(spark):
    table = records(
        spark,
        ("a", 2000, stay("1/1/2000")),  # open, but a later stay starts
        ("a", 2002, stay("1/1/2000", "2/1/2001", current="1/1/2002")),  # released, then back inside
        ("a", 2003, stay("1/1/2000", "3/1/2003", current="1/1/2002")),
        ("b", 2000, stay("1/1/2000", "1/10/2000")),
        ("b", 2000, stay("1/10/2000", "1/20/2000")),  # touches
        ("b", 2001, stay("1/5/2000", "1/7/2000")),  # lies inside
        ("b", 2001, stay("1/21/2000")),
        ("c", 2000, stay("1/1/2000", "1/1/2000")),  # no stay
        ("c", 2000, stay("2/1/2000", current="1/1/2000")),  # dates in the wrong order
    )
    expected = {
        ("a", day("1/1/2000")): (day("2/1/2001"), None),
        ("a", day("1/1/2002")): (day("3/1/2003"), 334),
        ("b", day("1/1/2000")): (day("1/20/2000"), None),
        ("b", day("1/21/2000")): (None, 1),
    }
    assert spells(table) == expected
    assert spells(table.union(table)) == expected


def test_measured_returns_add_up(spark):
    back = lambda n, current: (f"r{n}", 2010, stay("1/1/2000", "1/1/2001", current=current))
    table = records(spark, back(1, "12/1/2001"), back(2, "6/1/2002"), back(3, "1/1/2015"), ("r4", 2010, stay("1/1/2000", "1/1/2001")))
    # Each release between two admissions opens another stay that hasn't ended.
    found = {(r.outflow_to, r.compartment_duration, r.compartment): r.total_population for r in history.return_schedule(table).collect()}
    assert found == {
        ("prison", 12, "release"): 0.25, ("prison", 24, "release"): 0.25, ("prison", 36, "release"): 0.0,
        ("release_full", 36, "release"): 0.5, ("release_full", 36, "release_full"): 1.0,
    }


def test_versions_of_a_record_in_any_order_of_files(spark, tmp_path):
    rows = {
        2003: stay("1/1/2000", status="IN CUSTODY"),
        2005: stay("2000-01-01", status="IN CUSTODY"),  # the same dates in another format
        2007: stay("1/1/2000", "5/5/2006"),
        2009: stay("1/1/2000", "5/5/2006", crime="ARSON"),
    }
    table = records(spark, *[("a", year, texts) for year, texts in rows.items()], ("b", 2005, stay("1/1/2001")))
    expected = {
        ("a", 2003, 2007, "", "1/1/2000"), ("a", 2007, 2009, "custodyStatus,latestReleaseDate", "1/1/2000"),
        ("a", 2009, None, "crime1", "1/1/2000"), ("b", 2005, None, "", "1/1/2001"),
    }
    brief = lambda versions: {tuple(r) for r in versions.select("record_id", "valid_from", "valid_to", "changed", "dateReceivedOriginal").collect()}
    assert brief(history.record_versions(history.yearly_rows(table))) == expected
    of = lambda year: table.where(f"source_year = {year}")
    kept = str(tmp_path / "rows")
    versions = stores.start_history(of(2005), kept, str(tmp_path / "first"))
    for step, year in enumerate([2009, 2003, 2007, 2003]):  # later, older, between, and one once more
        versions = stores.add_to_history(of(year), year, kept, versions, str(tmp_path / f"{step}"))
    assert brief(versions) == expected


def test_the_most_similar_key_of_the_same_class(spark):
    asked = ["robbery  1st|B", "ROBBERY 2ND|B", "ARSON|C", "X|B", "|B"]
    known = [("ROBBERY 1ST|B", 5.0), ("ROBBERY 3RD|B", 3.0), ("ROBBERY 4TH|B", 2.0), ("ARSON|D", 1.0), ("ARSON", 9.0), ("OTHER|C", 0.0)]
    frequencies = spark.createDataFrame([(k, 2) for k in [*asked, "OTHER|C"]], "crime_type string, n long")
    found = suggest_minimum_keys(frequencies, spark.createDataFrame(known, "CRIME string, MM double"))
    rows = {r.crime_type: (r.suggested, r.similarity, r.minimum_years) for r in found.collect()}
    # " ROBBERY 2ND " has 11 triples, of which the three robberies share the seven up to "RY ".
    assert rows == {
        asked[0]: ("ROBBERY 1ST|B", 1.0, 5.0), asked[1]: ("ROBBERY 1ST|B", 7 / 15, 5.0),
        **{k: (None, 0.0, None) for k in asked[2:]},
    }


def test_bands_treat_rows_of_one_record_as_one(spark):
    rows = [("a", "T|D", 1), ("a", "T|D", 1), ("a", "T|D", 3), ("b", "T|D", 1), ("c", "T|D", 2)]
    stays = spark.createDataFrame(rows, "record_id string, crime_type string, stay_months long")
    found = {r.compartment_duration: r for r in people.hazard_bands(stays, cap(stays.stay_months, 360)).collect()}
    first = found[1]
    # Exits and stays at risk: a 2 of 3, b 1 of 1, c 0 of 1.
    error = math.sqrt((2 - 0.6 * 3) ** 2 + 0.4**2 + 0.6**2) / 5
    assert (first.hazard, first.n_records) == (0.6, 3) and first.std_error == pytest.approx(error)
    assert (found[2].n_records, found[3].n_records) == (2, 1)
    assert tuple(found[3])[2:] == (1.0, 1, 0.0, 1.0, 1.0)


def test_charges_that_stand_together(spark):
    both = {"crime1": "B", "class1": "D", "crime2": "A", "crime4": "B", "class4": "D"}
    table = records(spark, ("a", 2000, both), ("b", 2000, both), ("c", 2000, {"crime1": "A"}), ("d", 2000, {"crime1": "C"}), ("d", 1999, both))
    assert [tuple(r) for r in charge_combinations(table).collect()] == [("A|", "B|D", "", "", 2, pytest.approx(0.5 / (0.75 * 0.5)))]
    assert charge_combinations(table.limit(0)).isEmpty()


def test_profile_of_yearly_files(spark):
    crimes = [(2000, "X"), (2000, "Y"), (2000, ""), (2001, "Y"), (2001, "Z"), (2001, "Z"), (2001, " ")]
    table = records(spark, *[(str(i), year, {"crime1": crime}) for i, (year, crime) in enumerate(crimes)])
    found = profile.profile_files(table).where("column_name in ('crime1', 'DOB')")
    assert {tuple(r) for r in found.collect()} == {
        (2000, "crime1", 3, 1, 2, 2, "X", 1), (2001, "crime1", 4, 0, 3, 2, "Z", 2),
        (2000, "DOB", 3, 3, 0, 0, None, 0), (2001, "DOB", 4, 4, 0, 0, None, 0),
    }


def test_breaks_equal_the_cheapest_of_all_divisions():
    rng = random.Random(2)
    for _ in range(60):
        counts = [rng.choice((0, 0, 3, 9)) for _ in range(9)]

        def cost(edges):
            runs = [counts[a:b] for a, b in zip((0, *edges), (*edges, len(counts)))]
            return 5 * len(edges) - sum(2 * sum(r) * math.log(sum(r) / len(r)) for r in runs if sum(r))

        every = [edges for k in range(9) for edges in combinations(range(1, 9), k)]
        least = min(map(cost, every))
        found = tuple(breaks.level_breaks(np.array(counts), 5))
        assert cost(found) == pytest.approx(least)
        # The earliest first break, and no break only if nothing else is as cheap.
        assert found == min((e for e in every if cost(e) < least + 1e-9), key=lambda e: (*e, 9))


def test_breaks_skip_months_missing_in_all_files(spark):
    rows = [(step, "A|D", 2 if step < 20 else 40) for step in range(1, 40) if step != 10]
    rows += [(5, "B|D", 1), (39, "B|D", 1)]
    found = breaks.admission_breaks(spark.createDataFrame(rows, "time_step long, crime_type string, n long"))
    assert [tuple(r) for r in found.collect()] == [("A|D", 20, 2.0, 40.0)]


def test_odds_are_at_the_top_of_the_likelihood(spark):
    rng = random.Random(9)
    rows = [
        (rng.choice(["A|D", "B|D", "C|E"]), rng.choice([1, 5, 12, 13, 30]), rng.random() < 0.8, dt.date(rng.choice([2001, 2002]), 5, 1),
         rng.choice([None, dt.date(1975, 1, 1), dt.date(1981, 12, 31)]))
        for _ in range(200)
    ]
    table = spark.createDataFrame(rows, "crime_type string, months long, released boolean, start_date date, born date")
    minimums = spark.createDataFrame([("A|D", 3.0), ("B|D", 0.0)], "CRIME string, MM double")
    found = {(r.trait, r.level): r for r in traits.hazard_by_traits(table, minimums).collect()}
    # All months written out, one observation each.
    months = []
    for key, n, released, start, born in rows:
        age = "unknown" if born is None else str((start.year - born.year) // 10 * 10)
        for m in range(1, n + 1):
            levels = {"served": str((m - 1) // 12), "admitted": str(start.year), "age": age, "class": key[-1], "minimum": "yes" if key == "A|D" else "no"}
            months.append((tuple(levels.items()), released and m == n))
    assert {k: r.observations for k, r in found.items()} == Counter(level for levels, _ in months for level in levels)
    assert {k: r.released for k, r in found.items() if r.released} == Counter(level for levels, out in months if out for level in levels)
    coefficient = {k: math.log(r.odds_factor) for k, r in found.items()}
    usual = {t: min((-r.observations, r.level) for r in found.values() if r.trait == t)[1] for t in traits.TRAITS}
    assert all(coefficient[k] == 0 for k in usual.items())
    # With the constant that fits these odds best, no coefficient can gain any more.
    odds = [(sum(coefficient[k] for k in levels), levels, out) for levels, out in months]
    low, high = -20.0, 20.0
    for _ in range(100):
        middle = (low + high) / 2
        short = sum(out - 1 / (1 + math.exp(-middle - x)) for x, _, out in odds)
        low, high = (middle, high) if short > 0 else (low, middle)
    for key, c in coefficient.items():
        slope = sum(out - 1 / (1 + math.exp(-low - x)) for x, levels, out in odds if key in levels)
        assert key in usual.items() or slope == pytest.approx(c, abs=1e-6)
    assert traits.hazard_by_traits(table.where("not released"), minimums).isEmpty()
