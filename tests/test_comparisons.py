"""Studies compared with each other, restated reports and the master table, on small
hand-made rows."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tests.conftest import trials_frame
from tests.test_outcomes import reports, study
from trialwise.plans import comparisons, history, master, restated


def test_rivals_are_counted_per_condition(spark):
    rows = [
        study("1", start="Jan 2021", completion="Mar 2021", conditions="Flu, flu ,Gout,,"),
        study("2", start="Mar 2021", completion="Apr 2021", conditions="FLU"),
        study("3", start="Jan 2021", completion="Jan 2021", conditions=" flu"),
        study("4", start="Feb 2021", completion="Feb 2021", conditions="flu"),
        study("5", start="May 2021", completion="May 2021", conditions="flu"),
        study("6", "Withdrawn", start="Jan 2021", completion="May 2021", conditions="flu"),
        study("7", start="Jan 2021", conditions="flu"),
        study("8", start="Jan 2021", completion="May 2021"),
    ]
    found = comparisons.competing_studies(trials_frame(spark, rows), reports(spark, [("7", "Completed", None, None)])).collect()
    assert {(r.id, r.condition): (r.n_rivals, r.peak_rivals) for r in found} == {
        ("1", "flu"): (3, 1), ("1", "gout"): (0, 0), ("2", "flu"): (1, 1), ("3", "flu"): (1, 1), ("4", "flu"): (1, 1), ("5", "flu"): (0, 0),
    }


def _registered(id, conditions, interventions=None, sponsor="Acme", start="Jan 2021"):
    return (id, sponsor, "Recruiting", start, None, "A", None, conditions, interventions)


def test_double_registrations_link_through_others(spark):
    rows = [
        _registered("1", "a,b"), _registered("2", "B , A,c", sponsor=" acme"), _registered("3", "b,c,d", start="January 5, 2021"),
        _registered("4", "a,b", start="Feb 2021"), _registered("5", "a,b", sponsor="Other"),
        _registered("6", "x", "y"), _registered("7", "y", "x"),  # a condition is no intervention
        _registered("8", ","), _registered("9", None), _registered("10", "a,b", sponsor=None),
        _registered("11", "q"), _registered("12", "Q"),
    ]
    found = {r.id: (r.group_id, r.group_size) for r in comparisons.double_registrations(trials_frame(spark, rows)).collect()}
    linked = {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3)}  # 1 and 3 only through 2
    assert found == linked | {"11": ("11", 2), "12": ("11", 2)}


def test_double_registrations_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    lists = {f"{i:03}": rng.sample("abcdefghijkl", rng.randint(1, 7)) for i in range(150)}
    group = {i: i for i in lists}
    for x in lists:
        for y in lists:
            both = len(set(lists[x]) & set(lists[y]))
            if x < y and len(lists[x]) + len(lists[y]) - both <= 2 * both and int(x) % 12 == int(y) % 12:
                old, new = sorted((group[x], group[y]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    rows = [_registered(i, ",".join(items), sponsor=f"S{int(i) % 12}") for i, items in lists.items()]
    found = {r.id: (r.group_id, r.group_size) for r in comparisons.double_registrations(trials_frame(spark, rows)).collect()}
    assert found == {i: (g, sizes[g]) for i, g in group.items() if sizes[g] > 1} and found


def test_expected_stops_follow_type_and_area(spark):
    rows = [
        study("1", "Completed", conditions="x", sponsor="P"), study("2", "Terminated", conditions="x,y", sponsor="P"),
        study("3", "Withdrawn", conditions=None, sponsor=None), study("4", "Completed", conditions="z", type=None, sponsor="Q"),
        study("5", "Recruiting", conditions="x", sponsor="Q"),
    ]
    mesh = spark.createDataFrame([("x", "C01.1"), ("x", "C01.2"), ("y", "C02"), ("z", None)], "term string, tree string")
    found = {r.sponsor: tuple(r)[1:] for r in comparisons.sponsor_stop_rate_adjusted(trials_frame(spark, rows), mesh).collect()}
    # Area C01: half a stopped study in one and a half; C02: half a study, stopped.
    assert found == {"P": (2, 1, 1.0, 1.0), None: (1, 1, 1.0, 1.0), "Q": (1, 0, 0.0, None)}


def test_only_late_records_restate_a_report(spark):
    trials = trials_frame(spark, [study("1", "Completed", completion="mar 2021", conditions="a"), study("2", conditions="b")])
    late = trials_frame(spark, [study("3", "Completed", completion="Mar 2021", conditions="b")])
    late = late.withColumn("loaded_at", late.loaded_at + dt.timedelta(days=365))
    mesh = spark.createDataFrame([("b", "C01")], "term string, tree string")
    pharma = spark.createDataFrame([("S",)], "parent_company string")
    assert restated.published_report_restated(trials, mesh, pharma).count() == 0
    found = {(r.analysis, r.label): tuple(r)[3:] for r in restated.published_report_restated(trials.union(late), mesh, pharma).collect()}
    assert found == {
        ("study_count", "n_rows"): (1, 2, 1, 3), ("study_count", "n_ids"): (2, 2, 2, 3), ("study_count", "n_distinct_rows"): (3, 2, 3, 3),
        ("studies_by_type", "A"): (1, 2, 1, 3), ("top_conditions", "b"): (2, 1, 1, 2), ("top_conditions", "a"): (1, 1, 2, 1),
        ("top_condition_roots", "C01"): (1, 1, 1, 2), ("completed_by_month", "Mar"): (1, 1, 1, 2),
    }


def test_master_table(spark):
    trials = trials_frame(
        spark,
        [
            ("1", "S", "Recruiting", "March 3, 2021", "May 2021", "A", None, "old", " pill,,pill, Äther"),
            ("2", "T", "Completed", "soon", "May 2021", "B", None, "Pain, acute,x,X ", None),
            ("3", None, None, None, None, None, None, "x", None),
        ],
    )
    ends = reports(spark, [("1", "Terminated", dt.date(2021, 4, 9), dt.date(2021, 5, 1))])
    filed = [(1, "1", dt.date(2021, 1, 1), "first"), (2, "1", dt.date(2021, 2, 1), "y"), (3, "3", dt.date(2021, 2, 1), None)]
    revisions = spark.createDataFrame(filed, "revision_id long, study_id string, revised_on date, conditions string")
    terms = [("pain, acute", "C10.1"), ("acute", "C99"), ("X", "C02"), ("x", "C01.5"), ("x", None), ("y", None)]
    mesh = spark.createDataFrame(terms, "term string, tree string")
    pharma = spark.createDataFrame([("T",), ("T",), (None,)], "parent_company string")
    found = {r.id: tuple(r)[3:] for r in master.study_master(trials, ends, revisions, mesh, pharma).collect()}
    day = dt.date
    assert found == {
        "1": ("Terminated", day(2021, 3, 1), day(2021, 4, 1), True, ["y"], [], ["pill", "Äther"], False),
        "2": ("Completed", None, day(2021, 5, 1), False, ["pain, acute", "x"], ["C01", "C02", "C10"], [], True),
        "3": (None, None, None, False, [], [], [], False),
    }


def test_named_conditions_gather_every_list_once(spark):
    lists = ["a,b,a", "b", "c", "d,a", "b, A ,none", "none", "", ",,", "x, y,b"]
    terms = [("a", "C01.1"), ("a", "C01.2"), ("A ", "C03"), ("b", None), ("b", "C02"), ("c", None), ("x, y", "C04")]
    found = master.named_conditions(
        spark.createDataFrame([(x,) for x in lists], "conditions string"), spark.createDataFrame(terms, "term string, tree string")
    )
    keys = re.search(r"keys=\[([^]]*)\], functions=\[[^\n]*collect_list\(term_roots", found._jdf.queryExecution().executedPlan().toString())[1]
    assert keys.startswith("conditions#") and "," not in keys  # the names of a list aren't held for each of its names
    assert sorted(map(tuple, found.collect())) == [
        ("", [], []), (",,", [], []), ("a,b,a", ["a", "b"], ["C01", "C02", "C03"]), ("b", ["b"], ["C02"]),
        ("b, A ,none", ["a", "b", "none"], ["C01", "C02", "C03"]), ("c", ["c"], []), ("d,a", ["a", "d"], ["C01", "C03"]),
        ("none", ["none"], []), ("x, y,b", ["b", "x, y"], ["C02", "C04"]),
    ]


def test_some_columns_of_a_record_are_those_of_the_whole_record(spark):
    texts = (None, "a", "b")
    rows = [(str(n % 40), *random.Random(n).choices(texts, k=8)) for n in range(400)]
    trials = trials_frame(spark, rows).withColumn("loaded_at", F.lit(dt.datetime(2022, 1, 1)))  # all loaded at once
    whole = history.current_study_state(trials)
    for columns in (["id", "status"], ["id", "status", "type", "conditions"], ["id", "interventions"]):
        expected = whole.select(*columns, "snapshot_year")
        assert sorted(history.current_study_state(trials, *columns).collect(), key=str) == sorted(expected.collect(), key=str)


def test_rivals_of_repeated_and_unreadable_records(spark):
    flu = {"start": "Jan 2021", "completion": "Feb 2021", "conditions": "flu"}
    rows = [study("1", **flu), study("1", **flu), study("2", **flu), study(None, **flu), study("Id", **flu)]
    rows += [study("3", start="soon", completion="Feb 2021", conditions="flu"), study("4", start="Jan 2021", completion="Feb 2021", conditions=" , ")]
    found = comparisons.competing_studies(trials_frame(spark, rows), reports(spark, [])).collect()
    assert sorted(map(tuple, found)) == [("1", "flu", 1, 1), ("2", "flu", 1, 1)]
    assert comparisons.competing_studies(trials_frame(spark, []), reports(spark, [])).collect() == []
