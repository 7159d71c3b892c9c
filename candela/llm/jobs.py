"""Jobs over the landed text tables, one function of (spark, folder) for each.

Each job applies one operator to its whole table and returns counts and digests
of what the operator made.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.archives import mark_revisits, read_archives, write_archives
from candela.llm.bpe_trie import encoded
from candela.llm.chat import format_conversations, parse_marked_turns, unescape
from candela.llm.language_model import score_texts
from candela.llm.manifest import field_digest, folded, proof_digests, with_proofs
from candela.llm.mixing import mix_sources, repeating_weights, word_count
from candela.llm.near_duplicates import near_duplicates
from candela.llm.repeats import remove_repeats
from candela.llm.storage import new_folder, shuffles_removed, stored
from candela.llm.token_files import read_token_files, starts_overall, write_token_files
from candela.llm.vector_search import top_k
from candela.llm.overlap import find_overlaps
from candela.llm.quality import COUNTS, fit_quality_trees, judge_documents


def _read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def tokenizer_source(name: str) -> str:
    """The JSON text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed rules and the trees' verdict for every document."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    trees = fit_quality_trees(docs, _read(spark, folder, "labels", "doc_id", "quality"))
    return judge_documents(docs, trees).select(
        "doc_id", *(f"quality_result.{c}" for c in [*COUNTS, "base_failed", "kept", "score"]))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    return (docs.select("doc_id", encoded(F.col("text"), tokenizer_source("word_bpe_49k.json")).alias("tokens"))
            .select("doc_id", (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("tokens.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256")))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, token count and checksum, read back from the token files."""
    docs, path = _read(spark, folder, "documents", "doc_id", "text"), new_folder(spark, "token-files")
    with shuffles_removed(spark):
        write_token_files(docs, path, tokenizer_source("byte_bpe_50k.json"))
    rows = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return starts_overall(stored(rows, "token-rows")).select("doc_id", "start", "n_tokens", "ids_crc32")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = stored(_read(spark, folder, "documents", "doc_id", "source", "text")
                  .select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return (mix_sources(docs, repeating_weights(docs, (5, 2, 1)))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, in whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _read(spark, folder, "embeddings", "vec_id", "embedding").where(finite).select("vec_id", whole.alias("vector"))
    found = top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
    return found.withColumn("score", F.col("score").cast("bigint"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and trained text back from the output."""
    kind = "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>"

    @F.arrow_udf(kind)
    def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows, digest = [], lambda text: hashlib.sha256(text.encode()).hexdigest()
        for text, places in zip(formatted.to_pylist(), spans.to_pylist()):
            found = parse_marked_turns(text)
            trained = "".join(unescape(text[s["text_start"]:s["text_stop"]]) for s in places if s["role"] == "assistant")
            rows.append({"n_turns": len(found), "turns_sha256": digest("".join(f"{r}\n{t}\n" for r, t in found)),
                         "loss_chars": len(trained), "loss_sha256": digest(trained), "formatted_chars": len(text)})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return format_conversations(turns).select("conv_id", read_back("formatted", "spans").alias("found")).select("conv_id", "found.*")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold for each page: its payload's size and digest, or the page it revisits."""
    path = new_folder(spark, "archives")
    with shuffles_removed(spark):
        write_archives(mark_revisits(_read(spark, folder, "pages", "page_id", "url", "html")), path)
    return read_archives(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages that stand earlier in the corpus."""
    return remove_repeats(_read(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 percent alike, and each one's links."""
    return near_duplicates(_read(spark, folder, "documents", "doc_id", "text"), 3, 90, count_links=True)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document under a model that learns from nine tenths of them."""
    docs = _read(spark, folder, "documents", "doc_id", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False)))
    return score_texts(docs, ~F.col("held_out")).select("doc_id", "held_out", "model.*")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in a manifest of all documents, tried on texts that half of them have altered.

    A document whose id has an even checksum shows its text without line feeds.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    docs = _read(spark, folder, "documents", *fields, "text")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    shown = F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", field_digest(*fields, "text").alias("leaf"), field_digest(*fields, shown).alias("shown"))
    found = with_proofs(leaves).withColumn("folded_root", folded(F.col("shown"), F.col("merkle.proof")))
    return found.select("doc_id", "leaf", "merkle.subroot", "merkle.root", F.sha2(proof_digests(F.col("merkle.proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("merkle.root")).alias("verified"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands word for word in benchmark items, and in which."""
    found = find_overlaps(_read(spark, folder, "documents", "doc_id", "text"), _read(spark, folder, "benchmark", "item_id", "text"))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated"),
                        "overlap.longest")
