"""Queries that run each operator with its production settings on a folder of tables. For easier auditing, results
report counts and digests instead of the texts, token ids and files that the operators return.

The folder contains `documents` (doc_id, text, lang), `benchmark` (item_id, text), `pages` (page_id, url, html) and, if
any documents have been labelled, `labels` (doc_id, quality, toxic).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.llm import byte_pairs, packing, quality
from claimladder.llm.crf import ChainModel
from claimladder.llm.decontamination import flag_contamination
from claimladder.llm.documents import read_table, text_or_empty
from claimladder.llm.filter_audit import audit_filters
from claimladder.llm.license_scan import distinct_labels, scan_licenses
from claimladder.llm.line_dedup import drop_repeated_lines
from claimladder.llm.near_duplicates import find_near_duplicate_classes
from claimladder.llm.secret_scan import scan_secrets
from claimladder.llm.sharding import shuffle_into_shards
from claimladder.llm.spelling import group_variants, extract_words
from claimladder.llm.substring_dedup import remove_duplicate_substrings
from claimladder.llm.warc import index_captures, read_warc, write_warc
from claimladder.sources.files import unique_path
from claimladder.sources.scratch import scratch_folder

N_SHARDS = 24

_log = logging.getLogger(__name__)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def train_labeller(spark: SparkSession, folder: str) -> ChainModel:
    """Fit the line labeller on a bounded sample of labelled documents, or return the prior model if there are none."""
    try:
        labels = read_table(spark, folder, "labels")
    except FileNotFoundError:
        _log.warning(
            "%s holds no labels, so lines are labelled by the prior weights.", folder
        )
        return quality.PRIOR_MODEL
    return quality.fit_labeller(
        quality.build_line_examples(_read_documents(spark, folder), labels)
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.tokenize_and_split(_read_documents(spark, folder))
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).pieces


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and the longest match's location."""
    longest_match = F.col("longest_match")
    return flag_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        *(
            longest_match[field].alias(f"match_{field}")
            for field in ("length", "doc_start", "item_id", "item_start")
        ),
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicate_classes(_read_documents(spark, folder))


def uniform_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 24 shards balanced by row count."""
    return shuffle_into_shards(_read_documents(spark, folder), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's declared licenses and where the three base phrases match, including suppressed matches."""
    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == "base"
    )
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _count(base_detections).alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        F.array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(distinct_labels(base_detections), "licenses")),
            ",",
        ).alias("labels"),
        "score",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, content share and `kept` flag."""
    return quality.assess_quality(
        _read_documents(spark, folder), train_labeller(spark, folder)
    ).drop("text", "boilerplate_lines")


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back to verify it, and return each page's capture and any `error`."""
    archive_path = unique_path(scratch_folder(spark), "archive-")
    write_warc(read_table(spark, folder, "pages"), archive_path)
    captures = index_captures(read_warc(spark, archive_path, keeps_payloads=False))
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 13-grams and return each document's removed word count and a digest of the remaining words."""
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    deduped = remove_duplicate_substrings(_read_documents(spark, folder))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop frequent lines and return each document's dropped line count and a digest of the remaining text."""
    deduped = drop_repeated_lines(_read_documents(spark, folder))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each frequent word of six or more letters to a much more frequent word that may be its correct spelling."""
    return group_variants(extract_words(_read_documents(spark, folder)))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return byte_pairs.decode(byte_pairs.encode(_read_documents(spark, folder))).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five filters remove per language under each of their 120 orderings."""
    try:
        labels = read_table(spark, folder, "labels")
    except FileNotFoundError:
        _log.warning(
            "%s holds no labels, so no document counts as good or toxic.", folder
        )
        labels = None
    return audit_filters(read_table(spark, folder, "documents"), labels)
