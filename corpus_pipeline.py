"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame, which is
written as Parquet before the next stage reads it. All stages but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.config import new_output_dir
from reelfit.llm import decontamination, near_duplicates, quality, repeated_lines, subword_pieces
from reelfit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the counting rules and the trained classifier accept."""
    return quality.drop_poor_documents(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without later copies of repeated line runs."""
    return repeated_lines.drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, on word pairs: an edited word breaks only two of them."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat nothing of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of every document that is left."""
    return subword_pieces.encode_pieces(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; the result is read from the last stage's files."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
