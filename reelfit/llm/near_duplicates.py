"""Near-duplicate documents by min-max hashing.

Each hash function gives a document two signature values, the smallest and the
largest hash of its word shingles, so a signature costs half the evaluations.
Documents that agree on a band of values are candidates, and a link is made only
after comparing the full shingle sets.

Documents with equal sets are merged first. Then every document is compared
with one member of its bands, which connects most groups; only pairs that are
still unconnected, and that could overlap enough by how both differ from that
member, are compared after that. Where many such documents share a band, they
meet members drawn from it one after another, which connects nearly all of them,
before the pairs that are left are compared. So large groups cost few comparisons
and no link that matters is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.config import ensure_checkpoint_dir
from reelfit.llm import texts
from reelfit.llm.components import connected_components
from reelfit.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
HASHES = 80
BAND = 5
#: A band is crowded if its members have more than this number of others to meet, on average.
CROWD = 8
#: Members that a crowded band meets one by one, at most, before all pairs that are left are compared ...
TURNS = 4
#: ... and it meets no more of them once a turn links less than one in this number of members.
FEW = 50


def shingle_sets(block: texts.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and where each text's begin.

    A text of fewer words than a shingle has its whole word sequence as the only one.
    """
    found = texts.words(block)
    first, shingle = texts.windows(found, size)
    owner = found.text[first]
    count = np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < size))
    owner = np.concatenate([owner, short])
    shingle = np.concatenate([shingle, texts.spans_hash(found.hash, found.first[short], found.first[short + 1])])
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(owner[new], np.arange(len(block) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band keys of each set with shingles: every hash function's minimum and maximum, five values a band."""
    values = np.zeros((2 * HASHES, len(first) - 1), np.uint64)
    factors = texts.mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    for i in range(HASHES):
        hashed = shingles * factors[i] + factors[HASHES + i]
        hashed ^= hashed >> np.uint64(31)
        values[i] = np.minimum.reduceat(hashed, first[:-1])
        values[HASHES + i] = np.maximum.reduceat(hashed, first[:-1])
    bands = values.reshape(-1, BAND, values.shape[1])
    keys = np.zeros((len(bands), values.shape[1]), np.uint64)
    for i in range(BAND):
        keys = texts.mix(keys * np.uint64(31) + bands[:, i])
    return texts.mix(keys + np.arange(len(bands), dtype=np.uint64)[:, None]).T


def _lists(values: np.ndarray, width: int | np.ndarray, rows: int) -> pa.Array:
    first = np.arange(rows + 1) * width if isinstance(width, int) else width
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in texts.blocks(batches):
            shingles, first = shingle_sets(block, size)
            count = np.diff(first)
            filled = np.flatnonzero(count)
            starts = np.append(first[filled], len(shingles))
            sums = [np.zeros(len(block), np.uint64) for _ in range(2)]
            keys = np.zeros((0, 2 * HASHES // BAND), np.uint64)
            if len(filled):
                keys = signatures(shingles, starts)
                for i, x in enumerate(sums):  # equal sets have equal sums
                    x[filled] = np.add.reduceat(texts.mix(shingles + np.uint64(i)), starts[:-1])
            bands = np.concatenate([[0], np.cumsum((count > 0) * keys.shape[1])])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(count), *(pa.array(x.view(np.int64)) for x in sums), _lists(np.ascontiguousarray(keys).ravel(), bands, len(block))],
                ["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in texts.blocks(batches):
            shingles, first = shingle_sets(block, size)
            yield pa.RecordBatch.from_arrays([rows.column(0), _lists(shingles, first, len(block))], ["id", "shingles"])

    return run


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both shingle sets."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")).hint("merge"), end)
    return pairs


def _alike(shared: Column, size: Column, other_size: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size + other_size - shared)


def _linked(percent: int) -> Column:
    return _alike(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b"), percent)


def _outline(values: Column) -> Column:
    """A set's size and 256 bits that mark its values, enough to bound its overlap with another set."""
    word = lambda i: F.aggregate(
        F.filter(values, lambda x: x.bitwiseAND(3) == i), F.lit(0).cast("long"),
        lambda bits, x: bits.bitwiseOR(_one_bit(x)),
    )
    return F.struct(F.size(values).alias("size"), *(word(i).alias(f"w{i}") for i in range(4)))


def _one_bit(x: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(x, 8).bitwiseAND(63).cast("int"))


def _overlap_bound(one: str, other: str) -> Column:
    """No overlap of two outlined sets is larger than this: marks in common, and values that share a mark."""
    marks = lambda bits: sum((F.bit_count(bits(i)) for i in range(1, 4)), F.bit_count(bits(0)))
    hidden = lambda name: F.col(f"{name}.size") - marks(lambda i: F.col(f"{name}.w{i}"))
    return marks(lambda i: F.col(f"{one}.w{i}").bitwiseAND(F.col(f"{other}.w{i}"))) + F.least(hidden(one), hidden(other))


def _possible(percent: int) -> Column:
    """Whether two members of a band, the second with columns in _b, can be alike at all."""
    kept_by_both = F.col("centre_size") - F.col("lacks.size") - F.col("lacks_b.size") + _overlap_bound("lacks", "lacks_b")
    most = F.when(F.col("centre") == F.col("centre_b"), kept_by_both + _overlap_bound("adds", "adds_b")).otherwise(F.least("n_shingles", "n_shingles_b"))
    return _alike(most, F.col("n_shingles"), F.col("n_shingles_b"), percent)


def _links_between(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike: a, b and the component of each."""
    pairs = pairs.where(_possible(percent)).select(F.col("first").alias("a"), F.col("first_b").alias("b"), "component", "component_b").distinct()
    return _with_sets(pairs, sets).where(_linked(percent)).select("a", "b", "component", "component_b")


def _apart(members: DataFrame) -> DataFrame:
    """Members of the bands that hold more than one component."""
    split = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return members.join(split.select("band").hint("merge"), "band")


def _crowded(members: DataFrame) -> bool:
    """Whether the pairs within bands far outnumber the members."""
    pairs, rows = members.groupBy("band").agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * F.col("n")), F.sum("n")).first()
    return (pairs or 0) > CROWD * (rows or 0)


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                         min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets overlap by `min_percent` of
    their union; component_id is the smallest id reachable over links, and the
    document that bears it is kept. Null, empty and blank texts have no shingles,
    are linked with nothing and are kept. Rows without an id can't be told apart
    and are kept as components of their own (null). Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = rows.mapInArrow(_sign(shingle_words), f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = filled.groupBy(*same).agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"))

    members = classes.select("first", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = members.join(shared.hint("merge"), "band").checkpoint()
    involved = members.select(F.col("first").alias("id")).distinct()
    sets = rows.join(involved.hint("merge"), "id").mapInArrow(_sets(shingle_words), f"id {kind}, shingles array<long>").dropDuplicates(["id"]).checkpoint()

    # First each document meets the first member of one of its bands ...
    centres = members.groupBy("band").agg(F.min("first").alias("b"))
    met = members.join(centres.hint("merge"), "band").where("first <> b").groupBy(F.col("first").alias("a")).agg(F.min("b").alias("b"))
    met = _with_sets(met, sets).select(
        "a", "b", _linked(min_percent).alias("linked"), F.size("set_b").alias("centre_size"),
        _outline(F.array_except("set_b", "set_a")).alias("lacks"), _outline(F.array_except("set_a", "set_b")).alias("adds"),
    ).checkpoint()
    links = met.where("linked").select("a", "b")
    components = connected_components(links).checkpoint()

    # ... then others of its bands that no link connects it to yet. How two documents differ from the same
    # third one bounds their overlap, which rules out many pairs without comparing sets.
    named = members.join(components.hint("merge"), members["first"] == components["node"], "left").select(*members.columns, F.coalesce("component", "first").alias("component"))
    none = _outline(F.array().cast("array<long>"))
    left = _apart(named).join(met.hint("merge"), F.col("first") == F.col("a"), "left").select(
        *named.columns, F.coalesce("b", "first").alias("centre"), F.coalesce("centre_size", "n_shingles").alias("centre_size"),
        F.coalesce("lacks", none).alias("lacks"), F.coalesce("adds", none).alias("adds"),
    ).checkpoint()
    # Crowded bands first meet one member after another, as comparing all pairs would grow with the square of the group.
    for turn in range(TURNS if _crowded(left) else 0):
        of_band = F.struct(*(F.col(c).alias(f"{c}_b") for c in left.columns if c != "band"))
        drawn = left.groupBy("band").agg(F.min_by(of_band, F.xxhash64("first", F.lit(turn))).alias("drawn")).select("band", "drawn.*")
        found = _links_between(left.join(drawn.hint("merge"), "band").where("component <> component_b"), sets, min_percent).checkpoint()
        links = links.unionAll(found.select("a", "b"))
        merged = connected_components(found.select(F.col("component").alias("a"), F.col("component_b").alias("b")))
        renamed = left.join(merged.select(F.col("node").alias("component"), F.col("component").alias("into")).hint("merge"), "component", "left")
        left = _apart(renamed.withColumn("component", F.coalesce("into", "component")).select(*left.columns)).checkpoint()
        if found.count() * FEW <= left.count():
            break
    # A pair that shares several bands is compared in the first of them.
    left = left.join(left.groupBy("first").agg(F.collect_set("band").alias("bands")).hint("merge"), "first")
    right = left.select("band", *(F.col(c).alias(f"{c}_b") for c in left.columns if c != "band"))
    first_shared = F.col("band") == F.array_min(F.array_intersect("bands", "bands_b"))
    rest = left.join(right.hint("merge"), "band").where((F.col("component") < F.col("component_b")) & _possible(min_percent) & first_shared)
    more = _links_between(rest, sets, min_percent).select("a", "b")
    components = connected_components(links.unionAll(more)).checkpoint()
    named = classes.join(components.hint("merge"), F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    out = signed.select("id", *same).join(named.hint("merge"), same, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with one of each group of near-duplicates left; rows without an id stay."""
    gone = find_near_duplicates(docs, id_col, text_col, shingle_words).where("NOT kept").select(F.col("doc_id").alias("__copy"))
    return docs.join(gone.hint("merge"), docs[id_col] == gone["__copy"], "left_anti")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on word pairs."""
    return find_near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
