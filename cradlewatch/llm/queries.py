"""Named queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradlewatch.llm.byte_pairs import TokenizerFile
from cradlewatch.llm.decontamination import find_contamination
from cradlewatch.llm.identifiers import KINDS
from cradlewatch.llm.language_model import score_documents
from cradlewatch.llm.main_text import extract_main_text
from cradlewatch.llm.near_duplicates import group_near_duplicates
from cradlewatch.llm.packing import split_into_pieces, pack
from cradlewatch.llm.personal_data import find_personal_data
from cradlewatch.llm.quality import BASE_RULES, assess_quality
from cradlewatch.llm.repeated_lines import deduplicate_lines
from cradlewatch.llm.token_counts import count_tokens
from cradlewatch.llm.vocabulary import Vocabulary
from cradlewatch.llm.warc import read_archives, write_archives
from cradlewatch.workspace import materialise, new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word-level 10-gram overlap with benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of well-formed identifiers by kind, and all detected spans."""

    def serialise_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(span_strings, ",")

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("bigint")

    seeds = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(serialise_spans(seeds), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(seeds)).cast("bigint").alias("n_discovered"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and subword tokens in each document."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load()
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Split documents into pieces and pack them, replacing token ids with a CRC32 checksum."""
    pieces = split_into_pieces(docs, TokenizerFile.load())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether it passes the filter."""
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return assessed.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of them from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, Vocabulary.load(), held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and resolve each revisit record to its response."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    corrupt_record_error = F.raise_error(F.concat_ws(": ", "path", "offset", "error"))
    record_metadata = read_archives(spark, archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("own_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.when(F.isnull("error"), F.col("record_type"))
        .otherwise(corrupt_record_error)
        .alias("record_type"),
        F.coalesce("refers_to_record", "record_id").alias("response_id"),
    )
    records = materialise(record_metadata, "archived-records")
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "response_id", "page_id AS refers_to", "own_bytes AS full_bytes"
    )
    revisits = records.filter("record_type = 'revisit'").join(
        targets, "response_id", "left"
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        F.coalesce("full_bytes", "own_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate line runs, and the removed line numbers."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
        F.array_join("removed_lines", ",").alias("removed_lines"),
    )
