"""Corpus jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.llm import (
    exact_copies,
    filter_audit,
    fingerprints,
    main_text,
    near_copies,
    personal_data,
    repeated_lines,
    repeated_passages,
    source_mix,
    text_quality,
    token_alignment,
    web_archives,
    word_pieces,
)
from moodgauge.llm.common import read_table, sha256_hex


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines shared by three documents or more go from all but one; a digest of what each document keeps."""
    cleaned = repeated_lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a training mix in which sources weigh 1, 2 and 3 in turn, as words taken."""
    documents, taken = source_mix.queue_documents(read_table(spark, tables_dir, "documents"))
    words = taken.groupBy(F.col("doc_id").alias("id")).agg(F.sum("words").alias("taken"))
    return documents.join(words, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", word_pieces.token_ids(spark, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join("ids", " ")).alias("ids_sha256"),
        sha256_hex(word_pieces.decoded_text(spark, F.col("ids"))).alias("decoded_sha256"),
    )


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of another but for white space, and which one of each group stays."""
    return exact_copies.group_copies(read_table(spark, tables_dir, "documents"))


def dedup_near(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words, and which one of each group stays."""
    return near_copies.group_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all pages hold: type, payload size and digest of each page's record."""
    records = web_archives.archive_pages(read_table(spark, tables_dir, "pages"), with_html=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return text_quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail and IP addresses, card, phone, bank and social security numbers in each document, with their places."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        sha256_hex(listed(F.filter("spans", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike these and the next document are."""
    compared = fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))

    def written(digest: str, sketch: str) -> Column:
        return F.concat_ws(":", digest, F.array_join(sketch, ","))

    return compared.select(
        *("doc_id", "n_chars", "edited_sha256"),
        written("digest", "sketch").alias("fingerprint"),
        written("edited_digest", "edited_sketch").alias("edited_fingerprint"),
        *("near_edited", "near_next"),
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page, without menus, adverts, comments and the like."""
    extracted = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens of two tokenizers correspond, and how common its links are in the corpus."""
    aligned = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(sha256_hex(F.col("groups")))
    scored = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove in each language, in every order in which they can be applied."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def dedup_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings of 200 bytes that stand anywhere else go; a digest of what each document keeps."""
    cleaned = repeated_passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
