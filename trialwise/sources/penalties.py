"""Quoted CSV amendment files for the penalties table.

Every field is enclosed in '"' and inner quotes are doubled.  A record may
span physical lines (a newline inside a field), so lines are joined while
the text so far holds an odd number of quotes.  That parity is a running
total over line numbers, computed block-wise (see ``operators.prefix``), and
each joined unit is validated as exactly 34 quoted fields; anything else is
quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.operators.prefix import running_total
from trialwise.schemas import PHARMA_COLUMNS
from trialwise.sources.store import UnitFolders

# One quoted field: runs of non-quote characters or doubled quotes.  The
# possessive quantifiers keep the matcher from recursing per character.
_FIELD = r'"(?:[^"]++|"")*+"'
_RECORD = rf"^{_FIELD}(?:,{_FIELD}){{{len(PHARMA_COLUMNS) - 1}}}\z"
_FIELD_BODY = r'"((?:[^"]++|"")*+)"'


def _quote_count(col: str) -> F.Column:
    return F.length(F.col(col)) - F.length(F.replace(F.col(col), F.lit('"'), F.lit("")))


def _units(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Physical lines with the candidate record (``__unit``) each belongs to and
    the number of fields, or parts of one, that it holds (``__fields``, NULL if
    it is no run of quoted fields).

    A line may begin or end inside a field, which the quotes before it tell; such
    a side is closed before the line's shape is checked.
    """
    body = lines.where(F.col("line_no") != header_line).select("line_no", "line")
    body = body.withColumn("__q", _quote_count("line"))
    body = running_total(body, "line_no", "__q", "__q_incl")
    inside, open_end = (F.col("__q_incl") - F.col("__q")) % 2 == 1, F.col("__q_incl") % 2 == 1
    closed = F.concat(F.when(inside, '"x').otherwise(""), F.col("line"), F.when(open_end, 'x"').otherwise(""))
    fields = F.when(closed.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z"), F.regexp_count(closed, F.lit(_FIELD)))
    starts = body.select("line_no", "line", fields.alias("__fields"), (~inside).cast("int").alias("__start"))
    starts = starts.where(~((F.col("__start") == 1) & (F.col("line") == "")))
    return running_total(starts, "line_no", "__start", "__unit").select("line_no", "line", "__fields", "__unit")


def _unit_sizes(units: DataFrame) -> DataFrame:
    """Lines of each candidate record and whether it is a record: a field that
    goes on in the next line is counted in both."""
    whole = (F.count("__fields") == F.count(F.lit(1))) & (F.sum("__fields") - F.count(F.lit(1)) + 1 == len(PHARMA_COLUMNS))
    return units.groupBy("__unit").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"), F.coalesce(whole, F.lit(False)).alias("is_record")
    )


def assemble_units(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Join physical lines into records: (first_line_no, text).

    A line starts a record when the quotes before it are balanced; blank lines
    that start one are skipped.  Lines inside a record keep their newline.
    Only candidates whose lines add up to a record are gathered, however long,
    so a stray quote in a corrupt file never pulls the rest of it into one task.
    """
    units = _units(lines, header_line)
    records = _unit_sizes(units).where("is_record").select("__unit")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    grouped = units.join(records, "__unit", "left_semi").groupBy("__unit").agg(parts.alias("__parts"))
    return grouped.select(
        F.col("__parts")[0]["line_no"].alias("first_line_no"),
        F.array_join(F.transform("__parts", lambda p: p["line"]), "\n").alias("text"),
    )


def is_penalty_record(text) -> F.Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.rlike(_RECORD), F.lit(False))


def penalty_fields(text) -> list[F.Column]:
    """The 34 named columns of a valid unit: quotes unescaped, '' as NULL."""
    c = F.col(text) if isinstance(text, str) else text
    values = F.transform(
        F.regexp_extract_all(c, F.lit(_FIELD_BODY), 1), lambda v: F.replace(v, F.lit('""'), F.lit('"'))
    )
    return [F.nullif(F.get(values, i), F.lit("")).alias(name) for i, name in enumerate(PHARMA_COLUMNS)]


def parse_penalty_lines(lines: DataFrame) -> DataFrame:
    """Parsed amendment records: first_line_no and all 34 penalty columns."""
    units = assemble_units(lines)
    return units.where(is_penalty_record("text")).select("first_line_no", *penalty_fields("text"))


def quarantined_penalty_lines(lines: DataFrame) -> DataFrame:
    """Lines of candidates that are not 34 quoted fields: (first_line_no,
    n_lines, line_no, line), the first two telling the candidate."""
    units = _units(lines)
    bad = _unit_sizes(units).where("NOT is_record")
    return units.join(bad, "__unit").select("first_line_no", "n_lines", "line_no", "line")


def merge_penalties(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert amendment records into the penalties table by (company, case_id).

    For every key with a non-NULL case_id among the updates, all base rows
    with that key are replaced by the update records with that key; update
    records with NULL case_id are added; other base rows stay as they are.
    The 34-column schema is kept.
    """
    cols = list(PHARMA_COLUMNS)
    new = updates.select(*cols)
    keys = new.where(F.col("case_id").isNotNull()).select(
        F.col("company").alias("__company"), F.col("case_id").alias("__case_id")
    ).distinct()
    cond = (base["company"] == keys["__company"]) & (base["case_id"] == keys["__case_id"])
    kept = base.select(*cols).join(keys, cond, "left_anti")
    return kept.unionByName(new)


INGESTED_COLUMNS = ("first_line_no", "company", "parent_company", "penalty_amount", "offense_group", "case_id", "description")
MERGED_COLUMNS = ("company", "parent_company", "case_id", "penalty_amount", "offense_group", "penalty_year")


def fingerprint(rows: DataFrame, cols=PHARMA_COLUMNS) -> str:
    """An order-independent fingerprint of a set of rows (count and sum of
    row hashes), used to recognise an amendment file applied before."""
    h = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in cols]).cast("decimal(38,0)")
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(h), F.lit(0))).first()
    return f"{n}-{total}"


def apply_amendments(spark, base: DataFrame, updates: DataFrame, table_root: str) -> DataFrame:
    """Apply an amendment file to a stored penalties table, once.

    Step N of the table is the merge of the N-th distinct amendment file into
    step N - 1 (step 0 merges into ``base``), stored with the fingerprint of that
    file, so that one commit holds both.  Applying a file again changes nothing.
    Returns the newest table.  Every step is written once and kept.
    """
    data = UnitFolders(spark, f"{table_root}/data", "step")
    schema = base.select(*PHARMA_COLUMNS, F.lit("").alias("applied_file")).schema
    applied = {r[0] for r in data.read_all(schema).select("applied_file").distinct().collect()}
    fp = fingerprint(updates.select(*PHARMA_COLUMNS))
    if fp not in applied:
        current = data.read_latest(schema)
        merged = merge_penalties(base if current is None else current, updates)
        data.write(merged.withColumn("applied_file", F.lit(fp)), len(data.committed()))
    newest = data.read_latest(schema)
    return newest.select(*PHARMA_COLUMNS)


_TEXT = "string_agg(line, chr(10) ORDER BY line_no)"
_FIELD_RE = '"([^"]|"")*"'
_UNITS_SQL = f"""
WITH b AS (SELECT line_no, line, length(line) - length(replace(line, '"', '')) AS q
           FROM penalty_lines WHERE line_no <> 1),
c AS (SELECT *, sum(q) OVER (ORDER BY line_no) - q AS before FROM b),
d AS (SELECT *, CASE WHEN before % 2 = 0 THEN 1 ELSE 0 END AS start FROM c),
e AS (SELECT *, sum(start) OVER (ORDER BY line_no) AS unit FROM d WHERE NOT (start = 1 AND line = '')),
g AS (SELECT min(line_no) AS first_line_no, {_TEXT} AS text FROM e GROUP BY unit),
v AS (SELECT first_line_no,
             list_transform(regexp_extract_all(text, '"((?:[^"]|"")*)"', 1),
                            lambda x: nullif(replace(x, '""', '"'), '')) AS f
      FROM g WHERE regexp_full_match(text, '{_FIELD_RE}(,{_FIELD_RE}){{33}}'))"""

_POS = {c: i + 1 for i, c in enumerate(PHARMA_COLUMNS)}

INGEST_PENALTY_AMENDMENTS_SQL = (
    _UNITS_SQL
    + " SELECT first_line_no, "
    + ", ".join(f"f[{_POS[c]}] AS {c}" for c in INGESTED_COLUMNS[1:])
    + " FROM v"
)

APPLY_PENALTY_AMENDMENTS_SQL = (
    _UNITS_SQL
    + """,
u AS (SELECT """
    + ", ".join(f"f[{_POS[c]}] AS {c}" for c in PHARMA_COLUMNS)
    + """ FROM v)
SELECT """
    + ", ".join(MERGED_COLUMNS)
    + """ FROM pharma p
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.case_id IS NOT NULL AND u.company = p.company AND u.case_id = p.case_id)
UNION ALL SELECT """
    + ", ".join(MERGED_COLUMNS)
    + " FROM u"
)
