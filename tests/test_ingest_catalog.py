"""Raw line parsing, penalty amendments, catalog publishing and the report."""

import os

from pyspark.sql import functions as F

from trialwise.schemas import PENALTY_LINES_SCHEMA, PHARMA_COLUMNS, TRIAL_LINES_SCHEMA
from trialwise.sources import catalog, lines, penalties, tables
from trialwise.plans import report

HEADER = "Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions"


def test_line_classes_cover_every_line(spark):
    # Made-up raw lines: CR endings, a mid-file header, blanks, short, long
    # and a stray quote.
    raw = [
        HEADER,
        "CT1|S|Completed|Jan 2020|Jan 2021|X|Jan 2020|A,B|C\r",
        "",
        "\r",
        "id|again|header",
        "CT2|S|Completed",
        'CT3|"S|Completed|Jan 2020|Jan 2021|X|Jan 2020||',
        "CT4|S|extra|Completed|Jan 2020|Jan 2021|X|Jan 2020|A|C",
    ]
    df = spark.createDataFrame(
        [(i + 1, "registry_2025_000.txt", i + 1, line) for i, line in enumerate(raw)], TRIAL_LINES_SCHEMA
    )
    recs = {r["line_no"]: r for r in lines.parse_snapshot_lines(df).collect()}
    bad = {r["line_no"]: r for r in lines.quarantined_lines(df).collect()}
    assert set(recs) == {2, 7} and set(bad) == {6, 8}
    assert recs[2]["interventions"] == "C" and recs[2]["snapshot_year"] == 2025
    assert recs[7]["sponsor"] == '"S' and recs[7]["conditions"] is None
    assert (bad[6]["reason"], bad[6]["n_fields"]) == ("short", 3)
    assert (bad[8]["reason"], bad[8]["n_fields"]) == ("long", 10)
    fields = {r["line_id"]: r for r in lines.raw_line_fields(df).collect()}
    assert fields[6]["f5"] is None and fields[8]["f1"] == "S" and fields[8]["f5"] == "Jan 2021"


def _quoted(values):
    return ",".join('"' + ("" if v is None else v.replace('"', '""')) + '"' for v in values)


def test_penalty_records_span_lines_and_bad_ones_are_set_aside(spark):
    # Made-up amendment file: header, a record with a newline and quotes in
    # its description, a blank line, a record cut short, and a plain record.
    def record(company, case, description="d"):
        values = [None] * len(PHARMA_COLUMNS)
        values[PHARMA_COLUMNS.index("company")] = company
        values[PHARMA_COLUMNS.index("case_id")] = case
        values[PHARMA_COLUMNS.index("description")] = description
        return _quoted(values)

    multi = record('Acme "West", LLC', "C1", "first line\nsecond, line")
    text = [_quoted(PHARMA_COLUMNS), *multi.split("\n"), "", record("Cut", "C2").rsplit(",", 3)[0], record("Plain", None)]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], PENALTY_LINES_SCHEMA)
    got = {r["first_line_no"]: r for r in penalties.parse_penalty_lines(df).collect()}
    assert set(got) == {2, 6}
    assert got[2]["company"] == 'Acme "West", LLC' and got[2]["description"] == "first line\nsecond, line"
    assert got[6]["case_id"] is None and got[6]["penalty_year"] is None
    assert [(r["first_line_no"], r["line_no"]) for r in penalties.quarantined_penalty_lines(df).collect()] == [(5, 5)]


def test_penalty_record_of_many_lines_is_whole(spark):
    # A made-up record whose description has 12,000 lines, some with quotes.
    values = ["v"] * len(PHARMA_COLUMNS)
    values[PHARMA_COLUMNS.index("description")] = "\n".join('"' if i % 3 else "text, more" for i in range(12_000))
    text = [_quoted(PHARMA_COLUMNS), *_quoted(values).split("\n")]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], PENALTY_LINES_SCHEMA)
    (row,) = penalties.parse_penalty_lines(df).collect()
    assert row["description"] == values[PHARMA_COLUMNS.index("description")]
    assert penalties.quarantined_penalty_lines(df).count() == 0


def test_applying_an_older_amendment_again_keeps_the_newer(spark, scratch):
    def rows(*cases):
        return spark.createDataFrame([tuple(c if n == "case_id" else "v" for n in PHARMA_COLUMNS) for c in cases], ", ".join(f"{n} string" for n in PHARMA_COLUMNS))

    for file in ("A", "B", "A"):
        table = penalties.apply_amendments(spark, rows("old"), rows(file), f"{scratch}/penalties")
    assert sorted(r["case_id"] for r in table.collect()) == ["A", "B", "old"]


def test_publishing_to_a_new_path_leaves_no_old_year(spark, sf001, scratch):
    trials = tables.trials(spark, sf001)
    catalog.register_snapshot_tables(spark, trials, f"{scratch}/first", "test_moved")
    moved = catalog.register_snapshot_tables(spark, trials.where("snapshot_year = 2021"), f"{scratch}/second", "test_moved")
    assert [r["snapshot_year"] for r in moved.collect()] == [2021]


def test_unbalanced_quote_is_quarantined_without_gathering(spark):
    # Made-up corrupt amendment file: a stray quote opens a field that never
    # closes, so every later line joins one candidate record.
    text = [_quoted(PHARMA_COLUMNS), '"Broken', *[f"line {i}" for i in range(50)]]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], PENALTY_LINES_SCHEMA)
    assert penalties.parse_penalty_lines(df).count() == 0
    bad = penalties.quarantined_penalty_lines(df).collect()
    assert {(r["first_line_no"], r["n_lines"]) for r in bad} == {(2, 51)}
    assert sorted(r["line_no"] for r in bad) == list(range(2, 53))


def test_merge_laws(spark, sf01, scratch):
    base = tables.pharma(spark, sf01)
    updates = penalties.parse_penalty_lines(tables.penalty_lines(spark, sf01)).cache()
    merged = penalties.merge_penalties(base, updates)
    keys = updates.where(F.col("case_id").isNotNull()).select("company", "case_id").distinct()
    removed = base.join(keys, ["company", "case_id"], "left_semi").count()
    assert merged.count() == base.count() - removed + updates.count()
    assert merged.columns == list(PHARMA_COLUMNS)
    once = penalties.apply_amendments(spark, base, updates, f"{scratch}/penalties")
    twice = penalties.apply_amendments(spark, base, updates, f"{scratch}/penalties")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == merged.count()


def test_register_snapshots_replaces_rerun_years(spark, sf001, scratch):
    trials = tables.trials(spark, sf001)
    path = f"{scratch}/registry"
    first = dict(map(tuple, catalog.register_snapshot_tables(spark, trials, path, "test_registry").collect()))
    again = dict(
        map(tuple, catalog.register_snapshot_tables(spark, trials.where("snapshot_year = 2021"), path, "test_registry").collect())
    )
    assert first == again
    assert spark.table("test_registry_2021").count() == first[2021]
    from trialwise.plans import registry

    via_view = registry.top_conditions(tables.published(spark, "test_registry", 2021)).collect()
    assert via_view == registry.top_conditions(trials).collect()
    assert spark.sql("SELECT count(*) FROM test_registry WHERE snapshot_year = 2020").first()[0] == first[2020]


def test_report_writes_each_analysis_and_overwrites(spark, sf001, scratch):
    t, m, p = tables.trials(spark, sf001), tables.mesh(spark, sf001), tables.pharma(spark, sf001)
    out = f"{scratch}/report"
    first = dict(map(tuple, report.run_registry_report(spark, t, m, p, out).collect()))
    second = dict(map(tuple, report.run_registry_report(spark, t, m, p, out).collect()))
    assert set(first) == set(report.REPORT_ANALYSES) and first == second
    assert all(os.path.isdir(f"{out}/{name}") for name in report.REPORT_ANALYSES)
    assert first["study_count"] == 1 and first["monthly_series"] == 1


def test_external_table_and_stacked_views(spark, sf001, scratch):
    from trialwise.functions.text import split_literal
    from trialwise.operators.joins import join_inner

    path = f"{scratch}/mesh_copy"
    tables.mesh(spark, sf001).write.parquet(path)
    mesh = catalog.external_table(spark, "test_mesh", "term string, tree string", path)
    assert mesh.count() == tables.mesh(spark, sf001).count()
    items = tables.snapshot(tables.trials(spark, sf001), 2021).select(F.explode(split_literal("conditions")).alias("item"))
    catalog.named_view(items, "test_items")
    joined = catalog.named_view(join_inner(spark.table("test_items"), spark.table("test_mesh"), "item", "term"), "test_matches")
    assert spark.sql("SELECT count(*) FROM test_matches").first()[0] == joined.count() > 0


def test_unit_folders_skip_committed_and_ignore_failed_attempts(spark, scratch):
    from trialwise.sources.store import UnitFolders

    units = UnitFolders(spark, f"{scratch}/units", "batch")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert units.write(df, 0) is True
    assert units.write(df.limit(1), 0) is False
    # A folder left by an attempt that never committed (no _SUCCESS marker).
    os.makedirs(f"{scratch}/units/batch=000000000001/attempt=unfinished")
    assert [n for n, _ in units.committed()] == [0]
    assert units.write(df.limit(1), 1) is True
    assert [n for n, _ in units.committed()] == [0, 1]
    assert units.read_all("k int, v string").count() == 3
    assert units.latest(before=1)[0] == 0


def test_line_deliveries_are_stored_once(spark, scratch):
    from trialwise.sources.lines import ingest_lines

    # Made-up lines of two deliveries; the second has no valid record.
    schema = "line_id long, file_name string, line_no long, line string"
    good = "CT1|Org|Completed|Jan 2020|Jan 2021|Interventional|Jan 2020||Drug"
    first = spark.createDataFrame([(1, "registry_2025_a", 1, good), (2, "registry_2025_a", 2, good), (3, "registry_2025_a", 3, "a|b")], schema)
    second = spark.createDataFrame([(4, "registry_2025_b", 1, "x"), (5, None, None, None)], schema)
    tables = f"{scratch}/registry", f"{scratch}/quarantine"
    for delivery, n, bad in ((first, 2, 1), (second, 0, 1), (first, 2, 1)):
        records, quarantine = ingest_lines(delivery, *tables)
        assert records.count() == n and quarantine.where("line is not null").count() == bad
    assert spark.read.parquet(tables[0]).count() == 2
    assert spark.read.parquet(tables[1]).where("line is not null").count() == 2
    assert records.columns[-3:] == ["snapshot_year", "file_name", "line_no"]
