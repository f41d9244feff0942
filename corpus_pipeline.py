"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` are the documents that
the stage before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import default_vocabulary
from strata.llm.language_id import UNKNOWN, identify_languages, language_samples
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.packing import pack_documents
from strata.llm.queries import held_out
from strata.llm.simhash import near_duplicates
from strata.llm.substring_dedup import drop_repeated_passages
from strata.session import new_work_dir


def _with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The input rows held in ``row``, with a new text and its length."""
    out = rows.select(text.alias("_new_text"), "row.*")
    columns = [c for c in out.columns if c != "_new_text"]
    new = {"text": F.col("_new_text"), "n_chars": F.char_length("_new_text").cast("long")}
    return out.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or a letter."""
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    found = identify_languages(docs.select(F.struct("*").alias("whole"), "text"), samples)
    # without labels to learn from, nothing can be told apart and all documents stay
    return found.where(F.col("lang_pred") != UNKNOWN if samples else F.lit(True)).select("row.whole.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them."""
    return _with_text(drop_shared_lines(docs), F.col("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the largest id.

    Shared lines stay in the document with the largest id too, so the copy that
    still has them is the one that is kept. Rows that repeat an id count one by one.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.groupBy("component_id").agg(F.max("doc_id").alias("key")).select("key")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_earlier_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages that occur earlier, and documents of which nothing else is left.

    Texts without such passages stay as they are, with their white space.
    """
    found = drop_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return _with_text(found, F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("passage deduplication", drop_earlier_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    What each stage keeps is written to the shared folder, so a lost executor
    never sets the work back by more than one stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        kept = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, sf_dir)
