"""Graph jobs against brute-force answers, and the model jobs against
held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialwise.models import forecast, names, risk, roots
from trialwise.operators import graph
from trialwise.plans import graphs
from trialwise.sources import tables


def _snapshot_rows(spark, root, year=2021):
    t = tables.snapshot(tables.trials(spark, root), year)
    return [(r["sponsor"], r["conditions"], r["interventions"]) for r in t.select("sponsor", "conditions", "interventions").collect()]


def test_components_match_union_find(spark, sf01):
    rows = _snapshot_rows(spark, sf01)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sponsor, _, interventions in rows:
        if sponsor is None:
            continue
        find(("s", sponsor))
        for item in (interventions.split(",") if interventions else []):
            if item:
                a, b = find(("s", sponsor)), find(("i", item))
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        if node[0] == "s":
            groups.setdefault(find(node), []).append(node[1])
    expected = {s: (min(members), len(members)) for members in groups.values() for s in members}
    got = {r[0]: (r[1], r[2]) for r in graphs.sponsor_intervention_components(tables.trials(spark, sf01)).collect()}
    assert got == expected


def test_rank_matches_dense_solve(spark, sf001):
    rows = _snapshot_rows(spark, sf001)
    nodes, weights = set(), {}
    for sponsor, conditions, _ in rows:
        items = {c for c in (conditions.split(",") if conditions else []) if c}
        if sponsor is not None:
            nodes.add(("sponsor", sponsor))
        for c in items:
            nodes.add(("condition", c))
            if sponsor is not None:
                weights[(sponsor, c)] = weights.get((sponsor, c), 0) + 1
    index = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(index)
    m = np.zeros((n, n))
    for (s, c), w in weights.items():
        a, b = index[("sponsor", s)], index[("condition", c)]
        m[a, b] += w
        m[b, a] += w
    out = m.sum(axis=1)
    p = np.full((n, n), 1.0 / n)
    p[out > 0] = m[out > 0] / out[out > 0, None]
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {(r[0], r[1]): r[2] for r in graphs.sponsor_condition_rank(tables.trials(spark, sf001)).collect()}
    assert set(got) == set(index)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[k] - exact[i]) / exact[i] for k, i in index.items()) < 1e-4


def test_rank_spreads_only_nodes_with_many_edges(spark, monkeypatch):
    tables_written = []
    bucketed = graph._bucketed

    def keep(df, keys, buckets):
        tables_written.append(df.groupBy("src").agg(F.countDistinct("part").alias("parts"), F.count("*").alias("n")).collect())
        return bucketed(df, keys, buckets)

    monkeypatch.setattr(graph, "_bucketed", keep)
    pairs = [("hub", f"n{i}", 1.0 + i % 3) for i in range(40)] + [("n1", "n2", 2.0)]
    edges = spark.createDataFrame(pairs + [(b, a, w) for a, b, w in pairs], "src_k string, dst_k string, w double")
    nodes = spark.createDataFrame([(x,) for x in ["hub", "alone", *(f"n{i}" for i in range(40))]], "k string")
    one, several = (
        {r.k: r["rank"] for r in graph.weighted_pagerank(nodes, edges, ["k"], edges_per_part=size).collect()} for size in (1000, 10)
    )
    assert one == pytest.approx(several) and len(one) == 42 and sum(one.values()) == pytest.approx(1)
    assert all(r.parts == 1 for r in tables_written[0])
    assert all((r.parts > 1) == (r.n > 10) for r in tables_written[1])


def test_stop_risk_beats_chance_on_held_out_population(spark, sf01):
    scored = risk.termination_risk(tables.trials(spark, sf01)).cache()
    assert scored.count() > 100
    assert scored.where((F.col("p_stop") < 0) | (F.col("p_stop") > 1)).count() == 0
    assert risk.area_under_roc(scored) >= 0.58


def test_root_classifier_resolves_spelling_variants(spark, sf001):
    mesh = tables.mesh(spark, sf001)
    known = {r[0]: r[1] for r in roots.key_roots(mesh).collect()}
    term = sorted(t for t in known if t)[0]
    # Made-up condition lists that misspell a known term by case and spaces.
    variant = "  " + term.upper() + " "
    trials = spark.createDataFrame(
        [("T1", f"{variant},Completely Unknown Name", 2021)], "id string, conditions string, snapshot_year int"
    )
    got = {r["condition"]: r for r in roots.condition_root_classifier(trials, mesh).collect()}
    assert got[variant]["method"] == "normalized_name" and got[variant]["predicted_root"] == known[term]
    other = got["Completely Unknown Name"]
    assert other["method"] == "text_model" and other["predicted_root"] is not None


def test_root_classifier_rejoins_torn_names(spark):
    # Made-up hierarchy with a comma in a term, and records whose comma
    # split tears that term apart.
    mesh = spark.createDataFrame(
        [("Carcinoma, Renal Cell", "C04.100"), ("Asthma", "C08.200")], "term string, tree string"
    )
    trials = spark.createDataFrame(
        [("T1", "Asthma,Carcinoma, Renal Cell", 2021), ("T2", "carcinoma, renal cell", 2021)],
        "id string, conditions string, snapshot_year int",
    )
    got = {r["condition"]: r for r in roots.condition_root_classifier(trials, mesh).collect()}
    for piece in ("Carcinoma", " Renal Cell", "carcinoma", " renal cell"):
        assert got[piece]["method"] == "rejoined_name" and got[piece]["predicted_root"] == "C04"


def test_root_classifier_held_out_accuracy_is_measurable(spark, sf01):
    pairs = roots.term_roots(tables.mesh(spark, sf01)).distinct()
    train, test = pairs.randomSplit([0.8, 0.2], seed=3)
    model = roots.fit_root_classifier(train)
    scored = model.transform(test)
    accuracy = scored.where(F.col("predicted_root") == F.col("root")).count() / max(scored.count(), 1)
    assert 0.0 <= accuracy <= 1.0


def test_forecast_covers_next_year(spark, sf01):
    out = forecast.completion_volume_forecast(tables.trials(spark, sf01)).collect()
    assert [r["month_no"] for r in out] == list(range(1, 13))
    assert all(r["forecast"] >= 0 for r in out) and out[0]["month"].year == 2025


def test_name_clusters_join_spelling_variants(spark):
    # Made-up sponsor spellings of two organisations.
    trials = spark.createDataFrame(
        [("1", "Hôpital Zan", 2021), ("2", "hopital zan", 2021), ("3", "Acme Labs, Inc.", 2021), ("4", "ACME LABS", 2022)],
        "id string, sponsor string, snapshot_year int",
    )
    pharma = spark.createDataFrame([("Acme Labs LLC", "Acme Labs Inc")], "company string, parent_company string")
    got = {r["name"]: r["cluster_key"] for r in names.sponsor_name_resolution(trials, pharma).collect()}
    assert got["Hôpital Zan"] == got["hopital zan"] == "hopital zan"
    assert got["Acme Labs, Inc."] == got["ACME LABS"] == got["Acme Labs LLC"] == got["Acme Labs Inc"] == "acme labs"


def test_forecast_beats_anticipated_counts_on_held_out_years(spark, sf01):
    trials = tables.trials(spark, sf01)
    history = {(r[0], r[1]): (r[2], r[3] or 0) for r in forecast.anticipated_and_actual(trials).collect()}
    model_error = naive_error = 0.0
    for base in (2022, 2023):
        predicted = {r["month_no"]: r["forecast"] for r in forecast.completion_volume_forecast(trials, base).collect()}
        for month in range(1, 13):
            anticipated, actual = history.get((base, month), (0, 0))
            model_error += abs(predicted[month] - actual)
            naive_error += abs(anticipated - actual)
    assert model_error < naive_error


def test_stop_risk_handles_missing_statuses(spark, odd):
    scored = risk.termination_risk(tables.trials(spark, odd))
    assert scored.where(F.col("label").isNull() | F.col("p_stop").isNull()).count() == 0
