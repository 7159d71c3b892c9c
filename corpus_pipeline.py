"""Turn raw documents into a tokenised training mix.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder), works on all
that the stage before it kept, and is stored before the next one starts.  All but
the last return the columns of the documents they get.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.bpe_trie import encoded
from candela.llm.jobs import tokenizer_source
from candela.llm.mixing import mix_sources, repeating_weights, word_count
from candela.llm.near_duplicates import near_duplicates
from candela.llm.quality import fit_quality_trees, judge_documents
from candela.llm.repeats import remove_repeats
from candela.llm.storage import small_batches, stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
NEEDED = {"doc_id", "text", "source", "n_chars"}


def keeps_columns(stage: Stage) -> Stage:
    """Give a document's other columns names of their own while ``stage`` runs, so that none
    of the columns it works with replaces them."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = {c: c if c in NEEDED else f"own_{k}" for k, c in enumerate(docs.columns)}
        return stage(spark, docs.toDF(*names.values()), folder).toDF(*names)
    return renamed


@keeps_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the fixed quality rules or the trees reject."""
    small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return judge_documents(docs, fit_quality_trees(docs, labels)).where("quality_result.kept").select(docs.columns)


@keeps_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and those without an id.

    Different texts under one id are different documents; repeats of an id with its text are one.
    """
    small_batches(spark)
    marked = docs.where("doc_id is not null").withColumn("_mark", F.xxhash64("doc_id", F.col("text").isNull(), "text"))
    groups = near_duplicates(marked, 5, 80, doc_id="_mark").select(F.col("doc_id").alias("_mark"), "component_id").distinct()
    first = (marked.select("doc_id", "_mark").distinct().join(groups, "_mark").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_mark")).alias("first")).select("first._mark"))
    return (marked.join(first, "_mark", "left_semi").dropDuplicates(["_mark"]).select(docs.columns)
            .union(docs.where("doc_id is null")))


@keeps_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand in an earlier document."""
    small_batches(spark)
    cut = remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("repeats.kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


@keeps_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their weights."""
    sized = docs.withColumn("words_of_text", word_count(F.col("text")))
    mixed = mix_sources(sized, repeating_weights(docs, (5, 2, 1)), size="words_of_text")
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids, as little-endian unsigned 32-bit integers, in ``tokens``."""
    small_batches(spark)
    return docs.withColumn("tokens", encoded(F.col("text"), tokenizer_source("word_bpe_49k.json"))).withColumn("tokens", F.col("tokens.ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each is stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
