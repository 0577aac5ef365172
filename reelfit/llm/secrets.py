"""Secrets in documents: certain finds by pattern, and weak ones confirmed by what stands near them.

A cloud credential comes in parts: an access identifier, a secret, and often the
endpoint it is for. A secret by itself looks like any random token, so such a
token counts only within reach of an access identifier or, when something else
names a secret there, of an endpoint. The parts are linked by their intervals in
the text, one ordered pass per document, without forming pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfit.sources.tables import read_table

#: Kind, pattern, the group that must be long enough, and its least length.
CERTAIN = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Parts that count only together: random-looking tokens with digits and both cases, and places to log in to.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}+"
ENDPOINT = r"(?:https?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D\"'<>]+"
#: Characters between parts of one credential, at most.
REACH = 200
#: Matches listed at a time.
STRETCH = 256


def spans(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Start and end, in code points, of the matches whose group is at least so long.

    What lies between the matches gives their places: a match starts where all
    earlier pieces and matches end.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), value.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    length = lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))

    def step(state: Column, x: Column) -> Column:
        end = state["at"] + length(x)
        here = F.array(F.struct((state["at"] + F.length(x["gap"])).alias("start"), end.alias("end")))
        long_enough = F.coalesce(F.length(x["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    # A growing list is copied for every match, so the matches go through it in short stretches.
    def stretches(all_parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / STRETCH).cast("int")), lambda i: F.slice(all_parts, i * STRETCH + 1, STRETCH))

    def place(parted: Column) -> Column:
        sizes = F.transform(parted, lambda part: F.aggregate(part, F.lit(0), lambda n, x: n + length(x)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda upto, n: F.concat(upto, F.array(F.element_at(upto, -1) + n)))
        found_in = lambda part, start: F.aggregate(part, F.struct(start.alias("at"), empty.alias("spans")), step, lambda state: state["spans"])
        return F.flatten(F.zip_with(parted, F.slice(starts, F.lit(1), F.size(parted)), found_in))

    all_spans = _once(_once(parts, stretches), place)
    return F.when(text.rlike(pattern), all_spans).otherwise(empty)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _named(spans_: Column, kind: str, rank: int) -> Column:
    return F.transform(spans_, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(found), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """One row per document: its certain finds and the linked ones.

    Columns: doc_id, assign, access, hex (arrays of start and end), and linked,
    the weak tokens near an access identifier, or near an endpoint as well as a
    named secret. Null texts have none; a row without an id gets no linked
    tokens, and rows that share an id share theirs. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    certain = rows.select("doc_id", *(spans(F.col("text"), p, group, least).alias(kind) for kind, p, group, least in CERTAIN))

    near = rows.where(F.col("doc_id").isNotNull() & F.col("text").rlike("AKIA[A-Z0-9]{14}|://")).where(F.col("text").rlike(TOKEN))
    parts = near.select("doc_id", F.explode(F.concat(
        _named(spans(F.col("text"), TOKEN), "token", 0), _named(spans(F.col("text"), ENDPOINT), "endpoint", 1),
        *(_named(spans(F.col("text"), p, group, least), kind, 2) for kind, p, group, least in CERTAIN),
    )).alias("part")).select("doc_id", "part.*")
    scope = Window.partitionBy("doc_id").orderBy("start").rangeBetween(-reach, reach)
    by_now = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    certain_kind = F.col("kind").isin("assign", "access", "hex")
    has = lambda *kinds: F.coalesce(F.max(F.col("kind").isin(*kinds)).over(scope), F.lit(False))
    # A token inside a certain find or an endpoint is no find of its own.
    taken = F.coalesce(F.max(F.when(F.col("kind") != "token", F.col("end"))).over(by_now), F.lit(-1)) > F.col("start")
    same = F.max(certain_kind).over(Window.partitionBy("doc_id", "start"))
    linked = (
        parts.withColumn("near", has("access") | (has("endpoint") & has("assign"))).withColumn("taken", taken | same)
        .where("kind = 'token' AND near AND NOT taken").select("doc_id", "start", "end").distinct()
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("linked"))
    )
    return certain.join(linked, "doc_id", "left").withColumn("linked", F.coalesce("linked", F.array().cast("array<struct<start:int,end:int>>")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.concat(*(_named(F.col(kind), kind, i) for i, (kind, *_) in enumerate(CERTAIN)))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in CERTAIN),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, _named(F.col("linked"), "linked", len(CERTAIN)))).alias("spans"),
    )
