"""Each operator applied to its whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    byte_bpe, chat, decontamination, domain_scoring, fill_in_middle, mixing, personal_data, quality, resampling, secrets,
    similarity_join, spans, toxicity, warc,
)
from keyflow.llm.common import read_table
from keyflow.session import new_output_dir


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in each document, and how much of it they cover."""
    found = decontamination.contaminated_share(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.withColumns({c: F.array_join(F.col(c).cast("array<string>"), ",") for c in ("items", "near_items")})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules per document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, "score").select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word sequences overlap by 80% or more."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents")).drop("group_key", "row_key")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in each document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return _span_report(found, F.col("secrets"), secrets.KINDS[:3])


def _span_report(found: DataFrame, column: Column, base: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the spans of known formats, and all spans."""
    known = F.filter(column, lambda s: s["rank"] < len(base))
    return found.select(
        "doc_id",
        *[spans.count(column, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(spans.listing(known), 256).alias("base_sha256"),
        spans.listing(column).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers in each document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return _span_report(found, F.col("personal_data"), personal_data.KINDS[:4])


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return domain_scoring.cross_entropy_difference(read_table(spark, data_dir, "documents"), good)


def collapsed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered turns of conversations that no later snapshot repeats."""
    return chat.collapse_snapshots(read_table(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda column: F.nullif(F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1), F.lit("")).cast("long")
    return warc.read_archives(spark, path, payloads=False).where("record_type is not null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def texts_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document rearranged for filling in its middle, and restored, as digests."""
    found = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        F.col("fim_form").alias("form"),
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("fim_text"), F.col("fim_form")), 256).alias("restored_sha256"),
    )


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the test items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighed = resampling.importance(docs, read_table(spark, data_dir, "benchmark"))
    return resampling.draw(weighed.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of each document, and digests of them and of the text
    decoded from them.  The ranks are those of ``byte_bpe_50k.tiktoken`` in the
    folder ``TOKENIZER_DIR`` unless a path is given."""
    ranks = byte_bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    listed = F.array_join(F.col("tokens").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "tokens", "token_ends")
    return byte_bpe.decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
