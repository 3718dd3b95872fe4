"""Deduplicate runs of consecutive lines across the corpus using a suffix array.

Lines are split on line feeds and compared exactly. Blank lines neither match nor interrupt a
run. The corpus is ordered by ``doc_id``, nulls last, and a run may duplicate an earlier one in the
same document. The first occurrence of a line is never removed.

A unique line cannot be part of a duplicate run, so unique lines split documents into *segments* of
repeated lines. Identical segments, such as boilerplate and full copies, are deduplicated to their
first occurrence. Only distinct segments enter the suffix array, as sequences of line ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.llm.columns import WORD_PATTERN, let
from cradlewatch.llm.joins import DOC_KEY, BitmapFilter, document_key, to_keyed_rows
from cradlewatch.llm.suffix_array import SuffixArray, ranked
from cradlewatch.workspace import materialise

MIN_CHARS = 40

_LINE_HASH_COLUMNS = ["high_bits", "low_bits"]


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text`` and 0-based ``removed_lines`` for each row.

    A maximal repeated run is removed if it has at least ``min_lines`` lines and ``min_chars``
    characters, which preserves short coincidental matches. Blank lines within it are removed too.

    Null text stays null, and text with all lines removed becomes empty. Rows with the same id and
    text count as one document and get identical results. Rows that share only an id are ordered by
    text hash. Empty input returns no rows.
    """
    cleaned = _deduplicate_document_lines(
        docs.select("doc_id", "text"), min_chars, min_lines
    )
    return cleaned.select("row.*", "removed_lines")


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, keeping all rows and columns."""
    return _deduplicate_document_lines(docs, min_chars, min_lines).select("row.*")


def _deduplicate_document_lines(
    docs: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    runs = F.sort_array(F.collect_list(F.struct("position", "length"))).alias("runs")
    affected = materialise(
        _find_repeated_runs(docs).groupBy(*DOC_KEY).agg(runs), "repeated-runs"
    )
    rows = to_keyed_rows(docs)
    bitmap_filter = BitmapFilter(affected, ["id_key"])
    dedup_result = let(
        F.split("row.text", "\n"),
        lambda lines: _remove_runs(lines, min_chars, min_lines),
    )
    updated = bitmap_filter.passing(rows).join(affected, DOC_KEY, "left")
    updated = updated.select("row", F.inline(F.array(dedup_result)))
    updated = updated.select(
        F.col("row").withField("text", F.col("text")), "removed_lines"
    )
    return (
        bitmap_filter.stopped(rows)
        .select("row", F.array().alias("removed_lines"))
        .union(updated)
    )


def _find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find maximal duplicate runs: ``DOC_KEY``, ``position`` and ``length`` in non-blank lines."""
    segments = materialise(_find_repeated_segments(docs), "stretches")
    location = F.struct(*DOC_KEY, "position").alias("first")
    earliest = F.min(F.struct(location, "symbols")).alias("earliest")
    distinct_segments = segments.groupBy("digest").agg(earliest).select("earliest.*")
    sequences = ranked(distinct_segments, ["first"])[0].withColumnRenamed(
        "rank", "sequence_id"
    )

    # Exclude first occurrences by location, since a join on digest could be heavily skewed.
    duplicate_segments = segments.select(
        *DOC_KEY, "position", F.size("symbols").alias("length")
    )
    duplicate_segments = duplicate_segments.join(
        sequences.select("first.*"), [*DOC_KEY, "position"], "left_anti"
    )

    # A match is maximal unless it is a suffix of the match starting one line earlier.
    sequence_window = Window.partitionBy("sequence_id").orderBy("offset")
    matches = SuffixArray.of(sequences).earlier_matches()
    matches = matches.withColumn("before", F.lag("matched", 1, 0).over(sequence_window))
    runs = matches.filter("matched > 0 AND matched >= before").join(
        sequences, "sequence_id"
    )
    runs = runs.select("first.*", "offset", F.col("matched").alias("length"))
    runs = runs.select(*DOC_KEY, F.expr("position + offset AS position"), "length")
    return runs.unionByName(duplicate_segments.select(runs.columns))


def _find_repeated_segments(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, ``position``, ``symbols`` and ``digest`` per repeated-line segment."""
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    keyed_docs = docs.select(*document_key(), "text")
    lines = keyed_docs.select(
        *DOC_KEY, F.posexplode(non_blank_lines).alias("position", "line")
    )
    hashes = {name: F.xxhash64(F.lit(name), "line") for name in _LINE_HASH_COLUMNS}
    lines = lines.withColumns(hashes).drop("line")
    repeated_hashes = (
        lines.groupBy(_LINE_HASH_COLUMNS)
        .count()
        .filter("count > 1")
        .select(_LINE_HASH_COLUMNS)
    )
    line_ids, _ = ranked(repeated_hashes, _LINE_HASH_COLUMNS)
    repeated_lines = (
        lines.join(line_ids, _LINE_HASH_COLUMNS)
        .select(*DOC_KEY, "position", "rank")
        .distinct()
    )

    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy("position")
    )
    symbols = F.sort_array(F.collect_list(F.struct("position", "rank")))["rank"]
    segments = repeated_lines.withColumn("stretch", segment_id).groupBy(
        *DOC_KEY, "stretch"
    )
    segments = segments.agg(
        F.min("position").alias("position"), symbols.alias("symbols")
    )
    digest = F.unhex(F.md5(F.col("symbols").cast("string")))
    return segments.withColumn("digest", digest).drop("stretch")


def _remove_runs(lines: Column, min_chars: int, min_lines: int) -> Column:
    """Remove the ``runs`` that meet both thresholds, returning ``text`` and ``removed_lines``."""
    line_indices = F.transform(lines, lambda _, i: i)

    def find_removed_indices(non_blank_indices: Column) -> Column:
        def meets_thresholds(run: Column) -> Column:
            # Each line has at least one character, so checking the first min_chars lines is enough.
            prefix_indices = F.slice(
                non_blank_indices,
                run["position"] + 1,
                F.least(run["length"], F.lit(min_chars)),
            )
            n_chars = F.aggregate(
                prefix_indices, F.lit(0), lambda acc, i: acc + F.length(lines[i])
            )
            return (run["length"] >= min_lines) & (n_chars >= min_chars)

        def last_line_index(run: Column) -> Column:
            return non_blank_indices[run["position"] + run["length"] - 1]

        def expand_runs(runs: Column) -> Column:
            def get_new_indices(run: Column, index: Column) -> Column:
                start = F.greatest(
                    non_blank_indices[run["position"]],
                    last_line_index(F.get(runs, index - 1)) + 1,
                )
                return F.sequence(start, last_line_index(run))

            return F.flatten(F.transform(runs, get_new_indices))

        return F.coalesce(
            let(F.filter("runs", meets_thresholds), expand_runs), F.array()
        )

    def build_result(removed_indices: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(line_indices, removed_indices), lambda i: lines[i]
        )
        return F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            removed_indices.alias("removed_lines"),
        )

    non_blank_indices = F.filter(line_indices, lambda i: lines[i].rlike(WORD_PATTERN))
    return let(let(non_blank_indices, find_removed_indices), build_result)
