"""Join helpers that avoid shuffling text and use salting to spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["id_key", "text_key"]

_MAX_ID = 2**63 - 1
BITMAP_WORDS_CONF = "spark.cradlewatch.sieveWords"
_DEFAULT_BITMAP_WORDS = 2**20
_SALT_BUCKETS = 64


def document_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns: two non-null bigints that identify and order documents.

    Rows that share an id but differ in text get different keys. Keys sort by id, nulls last.
    """
    null_id_flag = F.col("doc_id").isNull().cast("bigint")
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id_key"),
        F.shiftleft(F.xxhash64("text"), 1).bitwiseOR(null_id_flag).alias("text_key"),
    ]


def document_id() -> Column:
    """Recover ``doc_id`` from the ``DOC_KEY`` columns."""
    return F.when(F.col("text_key").bitwiseAND(1) == 0, F.col("id_key")).alias("doc_id")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``DOC_KEY`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


class BitmapFilter:
    """A broadcast bitmap of hashed join keys, used to prefilter rows without shuffling them.

    Regardless of the key count, the broadcast holds at most ``spark.cradlewatch.sieveWords`` rows
    of 64 bits (about a million by default). A fuller bitmap gives more false positives, which the
    subsequent join removes. There are no false negatives.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        n_words = int(
            keys_df.sparkSession.conf.get(BITMAP_WORDS_CONF, str(_DEFAULT_BITMAP_WORDS))
        )
        key_hash = F.xxhash64(*keys)
        word = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
        bit = key_hash.bitwiseAND(63).cast("int")
        bitmap = keys_df.groupBy(word.alias("sieve_word")).agg(
            _bitmask_agg(bit).alias("sieve_bits")
        )
        self._bitmap = F.broadcast(bitmap)
        self._present = (word == F.col("sieve_word")) & (
            F.bit_get("sieve_bits", bit) == 1
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(self._bitmap, self._present, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent (the complement of ``passing``)."""
        return df.join(self._bitmap, self._present, "left_anti")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``DOC_KEY`` with ``excluded_keys``, which should be materialised."""
    keyed_docs = to_keyed_rows(docs)
    bitmap_filter = BitmapFilter(excluded_keys, ["id_key"])
    false_positives = bitmap_filter.passing(keyed_docs).join(
        excluded_keys, DOC_KEY, "left_anti"
    )
    return (
        bitmap_filter.stopped(keyed_docs).unionByName(false_positives).select("row.*")
    )


def with_group_summary(
    df: DataFrame, key: str, *aggregates: Column, salt: str, having: str = "true"
) -> DataFrame:
    """Add per-``key`` ``aggregates`` to each row, keeping only groups that satisfy ``having``.

    A window or an unsalted join would put a whole group into one task. To avoid that skew, rows are
    hashed into buckets by ``salt``, and each group's summary is replicated to its occupied buckets.
    """
    salted = df.withColumn(
        "lane", F.pmod(F.xxhash64(salt), F.lit(_SALT_BUCKETS)).cast("int")
    )
    groups = salted.groupBy(key).agg(
        *aggregates, _bitmask_agg(F.col("lane")).alias("lanes")
    )
    all_buckets = F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))
    replicated = groups.filter(having).withColumn("lane", F.explode(all_buckets))
    summaries = replicated.filter(F.bit_get("lanes", "lane") == 1).drop("lanes")
    return salted.join(summaries, [key, "lane"]).drop("lane")


def _bitmask_agg(bit: Column) -> Column:
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
