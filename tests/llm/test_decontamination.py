import hashlib
import random
import re

import pyarrow as pa

from cradlewatch.llm.decontamination import drop_contaminated, find_contamination
from cradlewatch.llm.joins import BITMAP_WORDS_CONF
from cradlewatch.llm.postings import PositionalIndex
from cradlewatch.llm.queries import benchmark_contamination, read_corpus_table
from cradlewatch.operators import bounded
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenise(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_phrase_matches(words, phrase, slop):
    """Yield the shortest ``(start, end)`` match at each start position, using a brute-force scan."""
    for start in range(len(words)):
        if words[start] == phrase[0]:
            num_matched = 0
            for pos in range(start, min(start + len(phrase) + slop, len(words))):
                num_matched += words[pos] == phrase[num_matched]
                if num_matched == len(phrase):
                    yield start, pos + 1
                    break


def reference_report(text, items, window_size, slop):
    words = tokenise(text)
    matched_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item_words in (
        (i, tokenise(text)) for i, text in items if tokenise(text)
    ):
        for phrase in (
            item_words[pos : pos + window_size]
            for pos in range(max(len(item_words) - window_size + 1, 1))
        ):
            for start, end in find_phrase_matches(words, phrase, slop):
                near_ids.add(item_id)
                if end - start == len(phrase):
                    exact_ids.add(item_id)
                    matched_positions.update(range(start, end))
    return (
        len(words),
        sorted(matched_positions),
        sorted(exact_ids - {None}),
        sorted(near_ids - exact_ids - {None}),
    )


def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("aaabbcd", k=5 * i))) for i in range(30)]
    phrases = [(i, rng.choices("abcde", k=1 + i % 5)) for i in range(25)]
    PositionalIndex.build(documents(spark, rows), path=str(tmp_path / "index"))
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    phrases_df = table(
        spark, phrases, phrase_id=pa.int64(), terms=pa.list_(pa.string())
    )
    matches_df = index.search(phrases_df, slop=2)
    assert collect_multiset(
        matches_df.select("phrase_id", "doc_id", "start", "end", "gap").collect()
    ) == collect_multiset(
        (phrase_id, doc_id, start, end, end - start - len(phrase))
        for phrase_id, phrase in phrases
        for doc_id, text in rows
        for start, end in find_phrase_matches(text.split(), phrase, 2)
    )


def test_report_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    rng = random.Random(2)
    first_text = generate_prose(rng, 25)
    second_text = generate_prose(rng, 12)
    items = [
        (1, first_text),
        (2, second_text),
        (2, "same ID"),
        (10, second_text),
        (None, "no id at all"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "École"),
        (7, "word for word"),
        (7, "word for word"),
    ]
    rows = [
        (1, f"{generate_prose(rng, 60)} {first_text} {generate_prose(rng, 9)}"),
        (2, second_text.title().replace(" ", ",\n")),
        (3, " ".join(first_text.split()[:9])),
        (
            4,
            " ".join(
                [*second_text.split()[:6], "slipped", "in", *second_text.split()[6:]]
            ),
        ),
        (5, f"{generate_prose(rng, 20_000)} {first_text}"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "term position words n_words"
    )
    actual = find_contamination(docs, make_benchmark(spark, items)).collect()
    assert collect_multiset(actual) == collect_multiset(
        (i, *reference_report(text, items, 10, 2)) for i, text in rows
    )
    assert [row.near_item_ids for row in actual if row.doc_id == 4] == [[2, 10]]


def test_drop_contaminated_preserves_clean_rows_when_bitmap_is_saturated(spark):
    rows = [
        (i, f"text number {i} " + "with a leak" * (i % 2)) for i in range(400)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows), "term")
    spark.conf.set(BITMAP_WORDS_CONF, "1")
    try:
        clean_rows = drop_contaminated(
            docs, make_benchmark(spark, [(1, "a leak")])
        ).collect()
    finally:
        spark.conf.unset(BITMAP_WORDS_CONF)
    assert collect_multiset(clean_rows) == collect_multiset(
        row for row in docs.collect() if "leak" not in (row.text or "")
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, "two words")])
    items = make_benchmark(spark, [(1, "two words")])
    assert find_contamination(docs, make_benchmark(spark, [])).collect() == [
        (1, 2, [], [], [])
    ]
    assert find_contamination(documents(spark, []), items).isEmpty()


def test_contamination_summary_matches_brute_force(spark, small_dir):
    items = read_corpus_table(spark, small_dir, "benchmark").collect()
    item_ids_by_ngram = {}
    for item_id, words in ((item.item_id, tokenise(item.text)) for item in items):
        for pos in range(len(words) - 9):
            item_ids_by_ngram.setdefault(tuple(words[pos : pos + 10]), set()).add(
                str(item_id)
            )
    expected = []
    for doc in read_corpus_table(spark, small_dir, "documents").collect():
        words = tokenise(doc.text)
        matches = {
            pos: item_ids_by_ngram.get(tuple(words[pos : pos + 10]), ())
            for pos in range(len(words))
        }
        matched_positions = {
            pos + offset for pos in matches if matches[pos] for offset in range(10)
        }
        item_ids = sorted(set().union(*matches.values()))
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc.doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    summary = benchmark_contamination(spark, small_dir).drop("n_near_items")
    assert collect_multiset(summary.collect()) == collect_multiset(expected)
    assert any(row[-1] for row in expected)
