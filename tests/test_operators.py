"""Operator semantics and laws, on made-up rows and on the tables."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import trials_frame
from trialwise.functions.amounts import parse_amount
from trialwise.functions.dates import first_of_month, is_month_text, month_ordinal, month_text_epoch
from trialwise.functions.text import name_key, split_literal, strip_cr
from trialwise.operators.filters import filter_any_field
from trialwise.operators.hierarchy import ancestors
from trialwise.operators.joins import join_anti, join_left, subtract_keep_duplicates
from trialwise.operators.pairs import unordered_pairs
from trialwise.operators.prefix import running_total
from trialwise.operators.ranking import exclude_top_row, sort_by_lookup
from trialwise.plans import records, registry
from trialwise.sources import tables


def test_difference_forms(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "v string")
    right = spark.createDataFrame([("a",), (None,)], "v string")
    assert sorted(r[0] for r in subtract_keep_duplicates(left, right, "v", "v").collect()) == ["b", "b"]
    plain = [r[0] for r in join_anti(left, right, "v", "v").collect()]
    assert sorted(map(repr, plain)) == sorted(map(repr, [None, "b", "b"]))


def test_anti_join_equals_left_join_then_null_filter(spark, sf001):
    t = tables.snapshot(tables.trials(spark, sf001), 2021).select("id", "sponsor")
    p = tables.pharma(spark, sf001).select("parent_company").distinct()
    anti = join_anti(t, p, "sponsor", "parent_company")
    outer = join_left(t, p.where(F.col("parent_company").isNotNull()), "sponsor", "parent_company")
    via_null = outer.where(F.col("parent_company").isNull()).select("id", "sponsor")
    assert sorted(map(tuple, anti.collect()), key=str) == sorted(map(tuple, via_null.collect()), key=str)


def test_exclude_top_row_removes_real_winner(spark):
    counts = spark.createDataFrame([("x", 5), ("", 3), ("y", 5)], "condition string, n long")
    left = sorted(map(tuple, exclude_top_row(counts, "n", "condition").collect()))
    assert left == [("", 3), ("y", 5)]


def test_sort_by_lookup_puts_unknown_last(spark):
    df = spark.createDataFrame([("Mar",), ("zzz",), ("Jan",), (None,), ("Abc",)], "m string")
    got = [r[0] for r in sort_by_lookup(df, "m", ["Jan", "Feb", "Mar"]).collect()]
    assert got == ["Jan", "Mar", "Abc", "zzz", None]


def test_filter_any_field_is_membership(spark):
    df = spark.createDataFrame([("Completed", None), ("x", "Completed"), ("Completed!", "y"), (None, None)], "a string, b string")
    assert filter_any_field(df, ["a", "b"], "Completed").count() == 2


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from(["A", "", " b", "c,", "|", ".", "é"]), min_size=0, max_size=6))
def test_split_literal_matches_python(spark, parts):
    text = ",".join(parts)
    got = spark.range(1).select(split_literal(F.lit(text), ",")).first()[0]
    assert got == text.split(",")


MONTH = re.compile(r"(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}")


@settings(max_examples=60, deadline=None)
@given(
    st.one_of(
        st.builds(lambda m, y: f"{m} {y}", st.sampled_from(["Jan", "mar", "DEC", "March", "TBD", "Sept"]), st.integers(0, 9999).map(lambda y: f"{y:04d}")),
        st.text(max_size=10),
    )
)
def test_month_parse_matches_strict_rule(spark, text):
    row = spark.range(1).select(
        is_month_text(F.lit(text)), month_ordinal(F.lit(text)), first_of_month(F.lit(text)).isNotNull()
    ).first()
    strict = MONTH.fullmatch(text) is not None
    assert row[0] == strict
    assert (row[1] is not None) == strict and row[2] == strict
    if strict:
        months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
        assert row[1] == int(text[4:]) * 12 + months.index(text[:3].lower())


def test_epoch_texts(spark):
    df = spark.createDataFrame([("Mar 2021",), ("mar 2021",), ("TBD 2021",), (None,), ("Jan 1970",), ("March 2021",)], "c string")
    epoch, text = month_text_epoch("c")
    got = {r[0]: (r[1], r[2]) for r in df.select("c", epoch, text).collect()}
    assert got["Mar 2021"] == (1614556800, "01-03-2021")
    assert got["mar 2021"] == (1614556800, "01-03-2021")
    assert got["Jan 1970"] == (0, "01-01-1970")
    assert got["TBD 2021"] == (None, None) and got[None] == (None, None) and got["March 2021"] == (None, None)


def test_amounts_and_keys(spark):
    df = spark.createDataFrame([("$1,234",), ("12a",), ("",), (None,), ("$0",)], "a string")
    assert [r[0] for r in df.select(parse_amount("a")).collect()] == [1234, None, None, None, 0]
    names = spark.createDataFrame([("  Acme Labs  ",), ("ACME LABS",), ("Acme  Labs",)], "n string")
    keys = [r[0] for r in names.select(name_key("n")).collect()]
    assert keys[0] == keys[1] == "acme labs" and keys[2] == "acme  labs"


def test_strip_cr_removes_one(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("\r",)], "l string")
    assert [r[0] for r in df.select(strip_cr("l")).collect()] == ["a", "a\r", "a", ""]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from(["C04", "017", "2", "x", ""]), min_size=1, max_size=5))
def test_ancestors_walk_to_root(spark, parts):
    code = ".".join(parts)
    got = spark.range(1).select(ancestors(F.lit(code))).first()[0]
    expected = [(".".join(parts[:i]), len(parts) - i) for i in range(len(parts) - 1, 0, -1)]
    assert sorted((tuple(x) for x in (got or [])), key=lambda t: t[1]) == expected


def test_pairs_are_all_unordered_pairs(spark):
    items = ["a", "b", "c", "d"]
    got = spark.range(1).select(unordered_pairs(F.array(*[F.lit(i) for i in items]))).first()[0]
    assert [tuple(p) for p in got] == [(a, b) for i, a in enumerate(items) for b in items[i + 1 :]]


def test_running_total_across_blocks(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 200)], "k long, v long")
    out = running_total(df, "k", "v", "s", block_size=16).orderBy("k").collect()
    acc = 0
    for r in out:
        acc += r["v"]
        assert r["s"] == acc


def test_laws_on_tables(spark, sf01):
    trials = tables.trials(spark, sf01)
    n_rows, n_ids, n_distinct = registry.count_studies(trials).first()
    assert n_ids <= n_distinct <= n_rows
    assert registry.studies_by_type(trials).agg(F.sum("n")).first()[0] == n_rows
    assert records.studies_by_type_and_status(trials).agg(F.sum("n")).first()[0] == n_rows
    assert records.distinct_trial_records(trials).count() == n_distinct
    share = registry.monthly_share(registry.completed_by_month(trials)).agg(F.sum("share")).first()[0]
    assert abs(share - 1.0) < 1e-9
    headers = trials.where(F.lower("id") == "id").count()
    years = [r[0] for r in trials.select("snapshot_year").distinct().collect()]
    assert sum(records.snapshot_rows(trials, y).count() for y in years) + headers == trials.count()


def test_repartitioning_changes_nothing(spark, sf01):
    trials = tables.trials(spark, sf01)
    a = registry.top_conditions(trials, k=50).collect()
    b = registry.top_conditions(trials.repartition(13, "sponsor"), k=50).collect()
    assert a == b


def test_header_rows_are_never_data(spark):
    rows = [("Id", "Sponsor", "Status", "Start", "Completion", "Type", "Submission", "Conditions", "Interventions"),
            ("T1", "S", "Completed", "Jan 2020", "Jan 2021", "X", "Jan 2020", "A", "B")]
    trials = trials_frame(spark, rows)
    assert registry.count_studies(trials).first()[0] == 1
    assert records.preview_trials(trials).count() == 2


def test_string_and_epoch_helpers(spark):
    from trialwise.functions.dates import from_epoch, month_name, month_number, to_epoch
    from trialwise.functions.text import str_concat, str_left, str_replace, str_substring, str_token

    df = spark.createDataFrame([('"Acme","Labs"', "15-Mar-2021", "Mar 2021", None)], "q string, d string, c string, n string")
    row = df.select(
        str_replace("q", '"', ""),
        str_token("q", ",", 1),
        str_left("c", 3),
        str_substring("c", 5, 8),
        str_concat(F.lit("01-"), "c"),
        str_concat(F.lit("01-"), "n"),
        to_epoch("d", "dd-MMM-yyyy"),
        from_epoch(F.lit(1615766400), "dd-MM-yyyy"),
        month_number(F.lit("Mar")),
        month_number(F.lit("mar")),
        month_name(F.lit(12)),
    ).first()
    assert tuple(row) == ("Acme,Labs", '"Labs"', "Mar", "2021", "01-Mar 2021", None, 1615766400, "15-03-2021", 3, None, "Dec")


def test_fields_by_position(spark):
    from trialwise.schemas import TRIAL_LINES_SCHEMA
    from trialwise.sources.lines import raw_line_fields

    df = spark.createDataFrame([(1, "registry_2025.txt", 1, "a|b|c")], TRIAL_LINES_SCHEMA)
    assert tuple(raw_line_fields(df, positions=(2, 0, 7), names=("x", "y", "z")).first()) == (1, "c", "a", None)


def test_broadcast_only_when_bounded(spark, sf001):
    from trialwise.operators.joins import broadcast_if_small, estimated_bytes

    mesh = tables.mesh(spark, sf001)
    assert estimated_bytes(mesh) is not None
    small = broadcast_if_small(mesh)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    big = spark.range(0, 50)
    kept = broadcast_if_small(big, max_rows=10, max_bytes=1)
    assert "broadcast" not in kept._jdf.queryExecution().analyzed().toString().lower()


def test_cluster_settings_scale_with_input():
    from trialwise.session import cluster_settings

    small = cluster_settings(10 << 30, executor_cores=64)
    large = cluster_settings(100 << 40, executor_cores=4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 25_600
    assert int(cluster_settings(1 << 50)["spark.sql.shuffle.partitions"]) == 50_000
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_sort_by_hidden_key_and_preview(spark):
    from trialwise.operators.ranking import sort_by_hidden_key
    from trialwise.sources.tables import preview

    df = spark.createDataFrame([("b", 2), ("a", 3), ("c", 1), (None, 0)], "k string, v long")
    assert [r[0] for r in sort_by_hidden_key(df, [F.col("v").desc()], ["k"]).collect()] == ["a", "b", "c", None]
    assert sort_by_hidden_key(df, [F.col("v")], ["k"]).columns == ["k"]
    assert [r[0] for r in preview(df, 2, [F.col("k").asc_nulls_last()]).collect()] == ["a", "b"]
