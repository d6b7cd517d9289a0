"""Yearly reports as they were published beside what the same reports say now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.functions.dates import is_month_text, month_index, month_name
from trialwise.operators.joins import broadcast_if_small
from trialwise.operators.lists import explode_list
from trialwise.operators.ranking import rank_order
from trialwise.plans.registry import STOPPED_STATUSES, parent_companies
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources.tables import data_rows


def _in_both() -> list[Column]:
    return [F.count("*").alias("n_now"), F.count_if("published").alias("n_published")]


def _answers(counts: DataFrame, analysis: str, label: str, k: int | None = None, order: list[Column] | None = None) -> DataFrame:
    """Rank the counts of each year twice, once per report, and keep ``k`` of either."""
    reports = F.array(
        F.struct(F.lit("now").alias("report"), F.col("n_now").alias("n")),
        F.struct(F.lit("published").alias("report"), F.col("n_published").alias("n")),
    )
    rows = counts.select("snapshot_year", F.col(label).alias("label"), F.inline(reports)).where("n > 0")
    place = Window.partitionBy("snapshot_year", "report").orderBy(*(order or rank_order("n", "label")))
    ranked = rows.withColumn("position", F.row_number().over(place))
    ranked = ranked.where(F.col("position") <= k) if k else ranked
    return ranked.select("snapshot_year", F.lit(analysis).alias("analysis"), "label", "report", "position", "n")


def _study_counts(rows: DataFrame) -> DataFrame:
    """Records, distinct ids and distinct records of each year in both reports; a report
    without records counts none."""
    records = rows.groupBy("snapshot_year", *RECORD_COLUMNS).agg(*_in_both())
    ids = records.groupBy("snapshot_year", "id").agg(
        F.sum("n_now").alias("rows_now"),
        F.sum("n_published").alias("rows_published"),
        F.count("*").alias("records_now"),
        F.count_if(F.col("n_published") > 0).alias("records_published"),
    )
    named = F.col("id").isNotNull()
    seen = {"now": named, "published": named & (F.col("rows_published") > 0)}
    sums = [F.sum(f"{what}_{r}").alias(f"{what}_{r}") for what in ("rows", "records") for r in seen]
    years = ids.groupBy("snapshot_year").agg(*sums, *[F.count_if(c).alias(f"ids_{r}") for r, c in seen.items()])
    measures = {"n_rows": "rows", "n_ids": "ids", "n_distinct_rows": "records"}
    cells = [
        F.struct(F.lit(label).alias("label"), F.lit(r).alias("report"), F.lit(i).alias("position"), F.col(f"{what}_{r}").alias("n"))
        for i, (label, what) in enumerate(measures.items(), 1)
        for r in seen
    ]
    return years.select("snapshot_year", F.lit("study_count").alias("analysis"), F.inline(F.array(*cells)))


def published_report_restated(trials: DataFrame, mesh: DataFrame, pharma: DataFrame) -> DataFrame:
    """The figures of every yearly report that changed after it was published on 1 March
    of the next year, because records of its snapshot were loaded later.

    Every analysis counts the rows of all years once, for both reports side by side, so
    neither years nor reports add scans; only ranked rows are compared.
    """
    day = F.make_date(F.col("snapshot_year") + 1, F.lit(3), F.lit(1))
    rows = data_rows(trials).where("snapshot_year IS NOT NULL").withColumn("published", F.coalesce(F.col("loaded_at") < day, F.lit(False)))

    def count(of: DataFrame, *keys) -> DataFrame:
        return of.groupBy("snapshot_year", *keys).agg(*_in_both())

    keep = ("snapshot_year", "published")
    items = count(explode_list(rows, "conditions", "condition", keep=keep), "condition")
    codes = mesh.groupBy("term", F.left("tree", F.lit(3)).alias("root")).agg(F.count("*").alias("copies"))
    roots = items.join(broadcast_if_small(codes), F.col("condition") == F.col("term")).groupBy("snapshot_year", "root").agg(
        *[F.sum(F.col(n) * F.col("copies")).alias(n) for n in ("n_now", "n_published")]
    )
    sponsors = count(rows, "sponsor")
    parents = broadcast_if_small(parent_companies(pharma))
    done = rows.where((F.col("status") == "Completed") & is_month_text("completion"))
    due = done.where(F.substring("completion", 5, 4).cast("int") == F.col("snapshot_year"))
    months = count(due, month_name(month_index(F.substring("completion", 1, 3))).alias("month"))
    answers = [
        _answers(count(rows, "type"), "studies_by_type", "type"),
        _answers(items, "top_conditions", "condition", 5),
        _answers(roots, "top_condition_roots", "root", 5),
        _answers(sponsors.join(parents, F.col("sponsor") == F.col("parent_company"), "left_anti"), "top_non_pharma_sponsors", "sponsor", 10),
        _answers(months, "completed_by_month", "month", order=[month_index("label")]),
        _answers(count(rows.where(F.col("status").isin(*STOPPED_STATUSES)), "sponsor"), "top_failed_sponsors", "sponsor", 10),
        _answers(count(explode_list(rows, "interventions", "item", keep=keep, drop_empty=True), "item"), "top_interventions", "item", 5),
    ]
    out = _study_counts(rows)
    for answer in answers:
        out = out.unionByName(answer)

    def of(report: str, column: str) -> Column:
        return F.max(F.when(F.col("report") == report, F.col(column))).alias(f"{column}_{report}")

    both = out.groupBy("snapshot_year", "analysis", "label").agg(
        of("published", "position"), of("published", "n"), of("now", "position"), of("now", "n")
    )
    same = F.col("position_published").eqNullSafe(F.col("position_now")) & F.col("n_published").eqNullSafe(F.col("n_now"))
    return both.where(~same)


_RANKED = """SELECT y, '{name}' AS analysis, CAST({label} AS VARCHAR) AS label, r,
  row_number() OVER (PARTITION BY y, r ORDER BY {order}) AS position, count(*) AS n FROM {rows} GROUP BY y, r, {label} QUALIFY position <= {k}"""
_BY_COUNT = "count(*) DESC, {0} NULLS LAST"


def _ranked(name: str, label: str, rows: str, k: int = 1000, order: str | None = None) -> str:
    return _RANKED.format(name=name, label=label, rows=rows, k=k, order=order or _BY_COUNT.format(label))


_ANSWERS = "\nUNION ALL ".join(
    [
        _ranked("studies_by_type", "type", "v"),
        _ranked("top_conditions", "c", "items", 5),
        _ranked("top_condition_roots", "left(tree, 3)", "items JOIN mesh ON term = c", 5),
        _ranked("top_non_pharma_sponsors", "sponsor", "(SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM pharma WHERE parent_company = sponsor))", 10),
        _ranked("completed_by_month", "strftime(done, '%b')", "months", order="min(done)"),
        _ranked("top_failed_sponsors", "sponsor", "(SELECT * FROM v WHERE status IN ('Withdrawn', 'Terminated'))", 10),
        _ranked("top_interventions", "i", "(SELECT y, r, unnest(string_split(interventions, ',')) AS i FROM v) WHERE i <> ''", 5),
    ]
)
PUBLISHED_REPORT_RESTATED_SQL = f"""
WITH t AS (SELECT *, snapshot_year AS y FROM trials WHERE NOT coalesce(lower(id) = 'id', false)),
v AS (SELECT *, 'now' AS r FROM t UNION ALL SELECT *, 'published' FROM t WHERE loaded_at < make_date(y + 1, 3, 1)),
items AS (SELECT y, r, unnest(string_split(conditions, ',')) AS c FROM v),
months AS (SELECT y, r, strptime('1 ' || completion, '%d %b %Y') AS done FROM v WHERE status = 'Completed'
           AND regexp_full_match(completion, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{{4}}') AND right(completion, 4) = CAST(y AS VARCHAR)),
c AS (SELECT years.y, reports.r, count(v.y) AS n_rows, count(DISTINCT id) AS n_ids,
             count(DISTINCT CASE WHEN v.y IS NOT NULL THEN row({", ".join(RECORD_COLUMNS)}) END) AS n_distinct_rows
      FROM (SELECT DISTINCT y FROM t) years CROSS JOIN (VALUES ('now'), ('published')) reports(r) LEFT JOIN v ON v.y = years.y AND v.r = reports.r GROUP BY ALL),
a AS (SELECT y, 'study_count' AS analysis, 'n_rows' AS label, r, 1 AS position, n_rows AS n FROM c
UNION ALL SELECT y, 'study_count', 'n_ids', r, 2, n_ids FROM c
UNION ALL SELECT y, 'study_count', 'n_distinct_rows', r, 3, n_distinct_rows FROM c
UNION ALL {_ANSWERS})
SELECT y AS snapshot_year, analysis, label,
       max(position) FILTER (WHERE r = 'published') AS position_published, max(n) FILTER (WHERE r = 'published') AS n_published,
       max(position) FILTER (WHERE r = 'now') AS position_now, max(n) FILTER (WHERE r = 'now') AS n_now
FROM a GROUP BY ALL HAVING position_published IS DISTINCT FROM position_now OR n_published IS DISTINCT FROM n_now
"""
