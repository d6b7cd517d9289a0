"""Personal data in texts, and terms that would give it away.

Patterns find email and IP addresses, card and phone numbers.  Masking them is
not enough where another term, a user name or a rare place, practically names
the person: how strongly a term reveals an entity is estimated from the corpus,
as the information that the term gives about the entity, measured against all
the information in the entity itself.  Terms beyond a threshold are found as
well, wherever they occur.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialwise.operators.joins import broadcast_if_small
from trialwise.session import work_dir

#: Patterns by kind.  A match starts where no earlier start could reach further
#: left (or right after the last match), which spares rescans of long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[REMOVED]"}
#: Matches of a text that are folded at once.
CHUNK = 128
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_WORD = r"(?U)[\p{L}\p{N}_]+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), value)
    return F.aggregate(each, F.lit(0), lambda s, d: s + d) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(found)).between(13, 19), _luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _in_chunks(items: Column, advance, fold) -> Column:
    """Fold an array with a running position in pieces, so that little is copied however
    many items there are.

    ``advance`` gives the position after a piece from the one before it, and ``fold`` the
    result of a piece from where it begins and ends; returns the array of results.
    """
    pieces = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int"))
    chunks = F.when(F.size(items) > 0, F.transform(pieces, lambda c: F.slice(items, c * CHUNK + 1, CHUNK)))

    def results(chunks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("places"))

        def place(s: Column, chunk: Column) -> Column:
            end = advance(s["at"], chunk)
            one = F.struct(s["at"].alias("begin"), end.alias("end"))
            return F.struct(end.alias("at"), F.concat(s["places"], F.array(one)).alias("places"))

        places = F.aggregate(chunks, start, place)["places"]
        return F.zip_with(chunks, places, lambda chunk, p: fold(chunk, p["begin"], p["end"]))

    return _let(chunks, results)


def spans(text: Column, kind: str, pattern: Column) -> Column:
    """Matches as (kind, start, end, value): code points, end exclusive."""
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.filter(F.arrays_zip(between.alias("gap"), values.alias("value")), lambda m: m["value"].isNotNull())
    none = F.array().cast(_SPANS)

    def advance(at: Column, pairs: Column) -> Column:
        return F.aggregate(pairs, at, lambda s, m: s + F.length(m["gap"]) + F.length(m["value"]))

    def step(s: Column, m: Column) -> Column:
        begin = s["at"] + F.length(m["gap"])
        end = begin + F.length(m["value"])
        one = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["found"], F.array(one)).alias("found"))

    def fold(pairs: Column, begin: Column, end: Column) -> Column:
        return F.aggregate(pairs, F.struct(begin.alias("at"), none.alias("found")), step)["found"]

    found = F.flatten(_let(pairs, lambda items: _in_chunks(items, advance, fold)))
    kept = F.filter(found, lambda m: _holds(kind, m["value"])) if kind in PATTERNS else found
    return F.when(F.regexp_count(text, pattern) > 0, kept).otherwise(none)


def _terms(docs: DataFrame) -> DataFrame:
    """(doc_id, term) for every word outside of email addresses, numbers aside."""
    text = F.regexp_replace(F.lower("text"), PATTERNS["email"], " ")
    words = docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))).alias("term"))
    return words.where(~F.col("term").rlike("^[0-9]+$"))


def revealing_terms(found: DataFrame, docs: DataFrame, folder: str, share: float = 0.9, contexts: int = 3) -> DataFrame:
    """(doc_id, terms): the terms in each document that reveal an entity.

    With p(e) the share of documents that hold entity e, and p(e|t) that among
    documents with term t, t reveals log(p(e|t) / p(e)) of the -log p(e) in e.
    A term counts from ``share`` of it on, if it shares ``contexts`` different
    texts with e, wherever in them both stand; copies of one text are a single one.
    """
    spark = docs.sparkSession
    total = F.lit(float(max(docs.count(), 2)))
    held = found.select("doc_id", "digest", F.explode("base").alias("m")).select("doc_id", "digest", F.concat_ws(":", "m.kind", F.lower("m.value")).alias("entity")).distinct()
    entities = held.groupBy("entity").agg(F.count("*").alias("holders"), F.countDistinct("digest").alias("texts")).where(F.col("texts") >= contexts)
    # Even if all holders of e have t, t can't be in more documents than this and reveal enough.
    most = F.col("holders") * F.pow(total / F.col("holders"), F.lit(1 - share)) * (1 + 1e-9)
    held.join(entities.select("entity", "holders", most.alias("most")), "entity").write.parquet(f"{folder}/held")
    held = spark.read.schema("entity string, doc_id long, digest string, holders long, most double").parquet(f"{folder}/held")
    limit = held.agg(F.max("most")).first()[0]
    if limit is None:
        return spark.createDataFrame([], "doc_id long, terms array<string>")
    counts = _terms(docs).groupBy("term").agg(F.count("*").alias("n")).where(F.col("n").between(contexts, limit))
    within = _terms(docs.join(held.select("doc_id").distinct(), "doc_id", "left_semi")).distinct().join(counts, "term")
    pairs = held.join(within, "doc_id").where(F.col("n") <= F.col("most"))
    pairs = pairs.groupBy("entity", "term", "holders", "n").agg(F.count("*").alias("both"), F.countDistinct("digest").alias("texts"))
    information = F.log(F.col("both") / F.col("n") * total / F.col("holders")) / F.log(total / F.col("holders"))
    pairs.where((F.col("texts") >= contexts) & (information >= share)).select("term").distinct().write.parquet(f"{folder}/telling")
    telling = spark.read.schema("term string").parquet(f"{folder}/telling")
    if telling.isEmpty():
        return spark.createDataFrame([], "doc_id long, terms array<string>")
    return _terms(docs).join(broadcast_if_small(telling), "term").groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def _found(docs: DataFrame, **options) -> DataFrame:
    """Every row as ``doc``, with its ``text``, ``base`` and ``terms`` beside it, so that
    no column of the documents can clash with one needed here."""
    spark = docs.sparkSession
    folder = work_dir(spark, "personal-data")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    base = F.concat(*(spans(F.col("text"), kind, F.lit(p)) for kind, p in PATTERNS.items()))
    rows.select("doc_id", F.sha2("text", 256).alias("digest"), base.alias("base")).where(F.size("base") > 0).write.parquet(f"{folder}/found")
    found = spark.read.schema(f"doc_id long, digest string, base {_SPANS}").parquet(f"{folder}/found")
    terms = revealing_terms(found, rows, folder, **options).select(F.col("doc_id").alias("id"), F.col("terms").alias("known"))
    pattern = F.concat(F.lit(r"(?iuU)(?<![\p{L}\p{N}_])(?:"), F.array_join("known", "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("key"), text.alias("text"))
    joined = whole.join(terms, F.col("key") == F.col("id"), "left")
    known = F.when(F.col("known").isNotNull(), spans(F.col("text"), "term", pattern)).otherwise(F.array().cast(_SPANS))
    return joined.select("doc", "text", base.alias("base"), known.alias("terms"))


def personal_data(docs: DataFrame, **options) -> DataFrame:
    """Add ``base`` (spans that patterns find, by kind and start) and ``terms``
    (spans of terms that reveal such data) to every document.

    Options are those of :func:`revealing_terms`.  NULL and empty texts have no
    spans.  Repeated rows are treated alike.  Rows without an id get no terms.  Columns
    ``base`` and ``terms`` that the documents have already are left out.
    """
    kept = [F.col(f"doc.{c}") for c in docs.columns if c not in ("base", "terms")]
    return _found(docs, **options).select(*kept, "base", "terms")


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame, **options) -> DataFrame:
    """Numbers of each kind, a digest of the pattern spans and a list of all."""
    found = personal_data(docs, **options)
    counts = [_count(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.concat("base", "terms")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")


def masked(text: Column, found: Column) -> Column:
    """Replace the spans in ``text`` by the names of their kinds.

    Each chunk of spans cuts its own stretch from the text first, so that a long text
    isn't searched from its start for every span.
    """
    masks = F.create_map(*(F.lit(x) for pair in MASKS.items() for x in pair))
    in_order = F.array_sort(F.transform(found, lambda m: F.struct(m["start"], m["end"], m["kind"])))

    def advance(at: Column, spans: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(spans, lambda m: m["end"])))

    def fold(spans: Column, begin: Column, end: Column) -> Column:
        def cut(stretch: Column) -> Column:
            def step(s: Column, m: Column) -> Column:
                gap = F.substring(stretch, s["at"] - begin + 1, m["start"] - s["at"])
                parts = F.when(m["start"] >= s["at"], F.concat(s["parts"], F.array(gap, masks[m["kind"]]))).otherwise(s["parts"])
                return F.struct(F.greatest(s["at"], m["end"]).alias("at"), parts.alias("parts"))

            start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.array_join(F.aggregate(spans, start, step)["parts"], "")

        return _let(F.substring(text, begin + 1, end - begin), cut)

    pieces = _let(in_order, lambda spans: _in_chunks(spans, advance, fold))
    rest = F.substring(text, F.array_max(F.transform(found, lambda m: m["end"])) + 1, F.length(text))
    return F.when(F.size(found) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)


def mask_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Replace every span by the name of its kind; overlapping ones by one name.

    Texts without spans, NULL included, and all other columns stay as they are.
    """
    hidden = F.when(F.col("doc.text").isNotNull(), masked(F.col("text"), F.concat("base", "terms")))
    return _found(docs, **options).select(*[hidden.alias(c) if c == "text" else F.col(f"doc.{c}") for c in docs.columns])
