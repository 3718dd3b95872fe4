import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cradlewatch.llm.quality import Rule, assess_quality, filter_by_quality, read_rules
from cradlewatch.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    get_executed_plan,
    generate_prose,
    table,
    with_conflicting_columns,
)


def reference_counts(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "A ", "#\n", "é\t", "\n", "\r\n"]
    rows = [(i, "".join(rng.choices(parts, k=i))) for i in range(150)] + EDGE_CASE_ROWS
    rows.append((999, f"{generate_prose(rng, 30_000)}\n" * 2 + "x" * 200_000))
    assessed_df = assess_quality(
        with_conflicting_columns(documents(spark, rows), "n_words kept")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual_df = assessed_df.select("doc_id", *count_columns)
    assert collect_multiset(actual_df.collect()) == collect_multiset(
        (i, *reference_counts(text)) for i, text in rows
    )


def test_each_low_quality_text_fails_only_its_expected_rule(spark):
    rng = random.Random(2)
    lines = [generate_prose(rng, 20) for _ in range(5)]
    clean_text = "\n".join(lines)
    cases = {
        "too_short": "the nine words of this text are too few",
        "repeated_phrases": f"{clean_text} {lines[0]}",
        "word_length": "a b c d e f g h i j k",
        "symbols": f"{clean_text} {'#' * 40}",
        "few_stop_words": " ".join(f"word{i}" for i in range(60)),
        "few_letters": f"{clean_text} {' '.join(map(str, range(100, 300)))}",
        "shouting": lines[0].upper(),
        "repeated_lines": "\n".join([lines[0], *["again"] * 5]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = list(enumerate([*cases.values(), clean_text]))
    failed_rules = [
        row.failed_rules for row in assess_quality(documents(spark, rows)).collect()
    ]
    assert failed_rules == [*([name] for name in cases), []]


def test_rules_load_from_table_and_thresholds_are_inclusive(spark):
    columns = {
        "name": pa.string(),
        "count": pa.string(),
        "per": pa.string(),
        "high": pa.float64(),
    }
    rules = read_rules(
        table(spark, [("marks", "n_symbols", "n_words", 0.2)], **columns)
    )
    docs = documents(spark, [(1, "a b c d #"), (2, "a b c #"), (3, None)])
    assert [row.doc_id for row in filter_by_quality(docs, rules).collect()] == [1, 3]
    assert filter_by_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="n_vowels"):
        assess_quality(docs, [Rule("vowels", "n_vowels", low=1)])


def test_filtering_preserves_columns_without_python_udfs_or_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "kept n_words failed_rules"
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.collect() == docs.filter("doc_id = 9004").collect()
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(filtered_df))
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_verdicts_match_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    verdicts = quality_verdicts(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert all(row.kept for row in verdicts if row.quality and not row.base_failed)
    low_quality_verdicts = [row.kept for row in verdicts if not row.quality]
    assert sum(low_quality_verdicts) <= 0.05 * len(low_quality_verdicts)
