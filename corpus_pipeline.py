"""Preparing a training corpus from raw documents, stage by stage.

1. ``quality``: documents that the quality classifier rejects go.
2. ``lines``: lines that stand elsewhere before, exactly or within two edits, go.
3. ``near_duplicates``: one document of each group of near-duplicates stays.
4. ``mix``: sources are taken in the shares that their weights give them.
5. ``pack``: the texts are tokenised and packed into sequences of at most 4096 tokens.

Every stage reads the stored result of the one before. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.line_dedup import dedup_lines
from martworks.llm.mixing import mix_sources, take_texts, word_count
from martworks.llm.near_dedup import near_duplicates
from martworks.llm.packing import pack_documents, word_tokenizer_file
from martworks.llm.quality import KEEP_SCORE, fit_quality, score_quality
from martworks.llm.tables import read_table
from martworks.operators.lineage import materialize
from martworks.session import fresh_dir


def _recount(docs: DataFrame) -> DataFrame:
    """``n_chars`` of changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as high as trusted ones do."""
    model = fit_quality(docs.select("doc_id", "text"), read_table(spark, folder, "labels"))
    return score_quality(docs, model).where(F.col("score") >= KEEP_SCORE).drop("score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that stand elsewhere before. A document goes only where nothing but
    blanks is left of it."""
    left = dedup_lines(docs).where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return _recount(left.drop("n_lines", "n_removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share asks for, three times at most."""
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return _recount(take_texts(docs, mix_sources(sized)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each piece of a document with its token ids, its sequence and its place there."""
    return pack_documents(docs, word_tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work folder."""
    docs = read_table(spark, folder, "documents")
    target = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
