"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, works on all of them and returns those that remain, with
the columns of the ``documents`` table; the last returns the place of each document's tokens in the sequences.
``run`` writes what a stage returns as Parquet under the session's ``spark.checkpoint.dir`` and reads it again for
the next, so a failure repeats one stage only.

Rows that are null or empty, repeat an id or carry further columns are treated as each operator states.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.decontaminate import mark_benchmark_passages
from quotesmith.llm.language_id import UNKNOWN, identify_languages, train_language_model
from quotesmith.llm.line_dedup import BLANKS, remove_repeated_lines
from quotesmith.llm.near_duplicates import near_duplicate_groups
from quotesmith.llm.packing import packed_places
from quotesmith.session import run_folder


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language: null ones and those without any letter.  Without any labelled text all others stay."""
    network, names = train_language_model(docs)
    return identify_languages(docs, network, names).where(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that an earlier document holds; drop documents of which nothing remains."""
    cut = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(BLANKS)) != ""))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id, once; one without an id only if none has any."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    kept = near_duplicate_groups(docs).groupBy("root").agg(F.min(place).alias("kept")).select("kept.doc_id", "kept.digest")
    own = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["digest"])
    return docs.join(kept, own, "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    marked = mark_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where("n_hit = 0").select("document.*")


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; ``TOKENIZER_DIR`` holds the vocabulary file."""
    return packed_places(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", with_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("sequences", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
