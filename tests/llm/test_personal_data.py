# All addresses, card numbers and phone numbers in this file are synthetic test data.
import hashlib
import random
import re

from cradlewatch.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from cradlewatch.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seeds(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_non_seed_matches(spark, texts, **settings):
    spans_df = find_personal_data(
        documents(spark, list(enumerate(texts))), BootstrapConfig(**settings)
    )
    return {
        (texts[row.doc_id][span.start : span.end], span.kind)
        for row in spans_df.collect()
        for span in row.spans
        if not span.is_seed
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"a_@.. -+(é😀\n",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "10.0.0.1",
        "+1 555 010 0199",
    ]
    parts += ["4111 1111 1111 1111", "99999999999"]
    rows = [(i, "".join(rng.choices(parts, k=25))) for i in range(400)] + EDGE_CASE_ROWS
    rows += [(1000, "a@b.c_d@e.f 1.2.3.4.5.6.7.8")] * 2
    rows += [(None, "😀 x@example.org"), (0, "1.1.1.1")]
    docs = with_conflicting_columns(documents(spark, rows), "spans kind value words")
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.is_seed])
        for row in find_personal_data(docs).collect()
    ]
    expected = [
        (i, [(start, end, kind) for kind, start, end in reference_seeds(t)])
        for i, t in rows
    ]
    assert collect_multiset(actual) == collect_multiset(expected)


def test_bootstrapping_discovers_new_formats_across_iterations(spark):
    local_numbers = [f"0{i}55 010 22{i}" for i in range(4)]
    texts = [f"Please call me +1 555 010 01{i:02d}." for i in range(12)]
    texts += [f"Please call me {number}." for number in local_numbers]
    texts += [f"Our hotline: {number}." for number in [*local_numbers, "555-0777"]]
    texts += [f"Write to user{i}@example.org." for i in range(6)]
    texts += ["Write to kim [at] example [dot] org.", "Order 123456789 has shipped."]
    first_pass_matches = {(number, "phone") for number in local_numbers}
    first_pass_matches.add(("kim [at] example [dot] org", "email"))
    assert collect_non_seed_matches(spark, texts, iterations=1) == first_pass_matches
    assert collect_non_seed_matches(spark, texts) == first_pass_matches | {
        ("555-0777", "phone")
    }


def test_common_words_are_not_used_as_context_cues(spark):
    texts = [
        f"{word} user{i}@example.org" for word in ("the", "very") for i in range(8)
    ]
    texts += ["the model3000", "very model4000", "very good " * 300]
    assert collect_non_seed_matches(spark, texts) == set()


def test_handles_long_repetitive_texts_and_many_spans(spark):
    texts = ["a" * 300_000 + "1", "1" * 300_000, "1 " * 150_000, "x@a" + ".b" * 100_000]
    texts += ["10.0.0.1, " * 20_000, "a." * 150_000 + "("]
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))))
    sizes = spans_df.orderBy("doc_id").selectExpr("size(spans)").collect()
    assert [size for (size,) in sizes] == [0, 0, 0, 1, 20_000, 0]
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_redaction_replaces_all_spans_and_preserves_other_data(spark):
    cases = [
        ("😀 x@example.org\ufeff and é 10.0.0.1", "😀 <email>\ufeff and é <ip>"),
        ("10.0.0.1.a.10.0.0.2@example.org, in one", "<email>, in one"),
        ("+1 555 010 0199 or 4111 1111 1111 1111!", "<phone> or <card>!"),
        ("é 10.0.0.1, " * 20_000, "é <ip>, " * 20_000),
    ]
    rows = [(i, *case) for i in (1, 1, None) for case in cases] + [
        (i, t, t) for i, t in EDGE_CASE_ROWS
    ]
    input_df, expected_df = (
        with_conflicting_columns(
            documents(spark, [(row[0], row[text_index]) for row in rows]), "cuts end"
        )
        for text_index in (1, 2)
    )
    redacted_df = redact_personal_data(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    assert collect_multiset(redacted_df.collect()) == collect_multiset(
        expected_df.collect()
    )
    assert redact_personal_data(documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_sample_corpus_seed_spans(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    for row in (
        personal_data_spans(spark, medium_dir).join(docs, "doc_id", "full").collect()
    ):
        seeds = reference_seeds(row.text)
        expected_spans = [":".join(map(str, seed)) for seed in seeds]
        assert row[1:5] == tuple(
            sum(seed[0] == kind for seed in seeds) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert re.search("[0-9@]", row.text) or not row.spans
