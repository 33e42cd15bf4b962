"""The operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import reply_trees
from finpanel.llm.backoff_scores import backoff_scores
from finpanel.llm.compression_rules import keep_passing, measures
from finpanel.llm.decontamination import benchmark_matches, drop_contaminated
from finpanel.llm.exact_dedup import exact_groups
from finpanel.llm.filter_audit import audit_documents
from finpanel.llm.main_text import extracted, tag_costs
from finpanel.llm.simhash_dedup import drop_near_duplicates, near_duplicates
from finpanel.llm.source_mix import mix, mixed_documents
from finpanel.llm.surrogates import replace_personal_data
from finpanel.llm.token_files import read_token_files, write_token_files
from finpanel.llm.warc_bundles import read_bundles, write_bundles

END_OF_DOCUMENT = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", extracted(pages["html"], tag_costs(pages)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, personal data in them replaced by surrogates.

    The key comes from the environment variable SURROGATE_KEY: who has it can tell which
    entity a surrogate stands for, so there is no default.
    """
    if not os.environ.get("SURROGATE_KEY"):
        raise RuntimeError("set SURROGATE_KEY to a secret key before replacing personal data")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, os.environ["SURROGATE_KEY"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """All conversations formatted, and digests of what their formatted texts hold when read back."""

    @F.arrow_udf("turns_sha256 string, loss_chars long, loss_sha256 string")
    def read_back(formatted: pa.Array, loss_spans: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(formatted.to_pylist(), loss_spans.to_pylist(), strict=True):
            turns = "".join(f"{role}\n{said}\n" for role, said in reply_trees.parse_turns(text))
            loss = "".join(reply_trees.unescape(text[s["start"] : s["stop"]]) for s in spans)
            rows.append({"turns_sha256": hashlib.sha256(turns.encode()).hexdigest(), "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest()})
        return pa.array(rows, pa.struct([("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    found = reply_trees.conversations(reply_trees.threaded(conversations))
    return found.withColumn("read", read_back("formatted", "loss_spans")).select("conv_id", "n_turns", "read.*", F.char_length("formatted").cast("long").alias("formatted_chars"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the quality verdict of all documents."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", measures(docs["text"]).alias("m")).select("doc_id", "m.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a mix of all sources takes of each document."""
    return mix(table(spark, data_dir, "documents")).select("doc_id", "_mix.size", "_mix.source_size", "_mix.target", "_mix.taken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids, and what the files hold."""
    return tokens_of(table(spark, data_dir, "documents"))


def tokens_of(docs: DataFrame) -> DataFrame:
    return read_token_files(write_token_files(docs, tokenizer_file(), END_OF_DOCUMENT))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives, and what the archives hold."""
    return read_bundles(write_bundles(table(spark, data_dir, "pages")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return backoff_scores(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from all documents, in every order."""
    return audit_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that differ in nothing but the case of A-Z; the latest one stays."""
    return exact_groups(table(spark, data_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def passing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_passing(docs)


def distinct_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def clean_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mixed_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources, a row for each time a document is taken."""
    return mixed_documents(docs)


def token_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' places in the token files."""
    return tokens_of(docs)
