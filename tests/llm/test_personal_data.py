"""All addresses and numbers in these tests are synthetic."""

import random
import re
from collections import Counter

from tablewatch.llm.personal_data import find_personal_data
from tests.llm.support import (
    create_df,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)


def is_luhn_valid(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def searched_plainly(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_span_texts(findings, texts):
    rows = findings.documents.collect()
    return {
        (kind, texts[row.doc_id][start:end])
        for row in rows
        for kind, start, end in row.spans
    }


def test_rule_spans_match_reference_regex_search(spark):
    fragments = [
        "a.b",
        "@",
        "@ex.org",
        "_x",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1 (555) ",
        "010-9999",
        "10.0.0.1",
        "256",
        "0007",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "9" * 25,
        "😀",
        "é",
        "\n",
        "٣",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    expected = list(map(searched_plainly, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    rows = (
        find_personal_data(create_docs_df(spark, texts))
        .documents.orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.rule_spans)) for row in rows] == expected
    assert all(set(row.rule_spans) <= set(row.spans) for row in rows)


def test_bootstrapping_learns_patterns_from_seeds_and_new_matches(spark):
    local_numbers = [f"555-01{n:02}" for n in range(16)]
    snippets = [f"call me at +1 202 555 01{n:02}" for n in range(60)]
    snippets += [f"call me at {number}" for number in local_numbers] + [
        f"hotline: {number}" for number in local_numbers
    ]
    snippets += ["hotline: 0800/123456", "invoice 555-0999", "hotline: 2020-01-01"]
    snippets += [f"{generate_text(n, 2)} 2020-01-01" for n in range(40)]
    texts = [
        f"{generate_text(n, 3)} {snippet} {generate_text(-n, 3)}"
        for n, snippet in enumerate(snippets)
    ]
    docs_df = create_docs_df(spark, texts)
    single_pass = find_personal_data(docs_df, iterations=1)
    multi_pass = find_personal_data(docs_df)
    assert {
        value for _, value in extract_span_texts(single_pass, texts) if value[0] != "+"
    } == set(local_numbers)
    assert extract_span_texts(multi_pass, texts) - extract_span_texts(
        single_pass, texts
    ) == {("phone", "0800/123456")}
    confidence = {row.pattern: row.confidence for row in multi_pass.patterns.collect()}
    assert confidence["me at _"] > confidence["hotline: _"] >= 0.6


def test_bootstrapping_iterates_until_convergence(spark):
    # Each pattern matches seven seeds and is accepted only after the previous pattern extracts its new value.
    cues = ["alpha", "bravo", "charlie", "delta", "echo"]
    seed_numbers = [f"+1 202 555 01{n:02}" for n in range(8)]
    chain = [seed_numbers.pop(), *(f"555-01{n:02}" for n in range(len(cues)))]
    texts = [
        f"{cue} {number}"
        for step, cue in enumerate(cues)
        for number in [*seed_numbers, *chain[step : step + 2]]
    ]
    matches = extract_span_texts(
        find_personal_data(create_docs_df(spark, texts)), texts
    )
    assert matches == {("phone", number) for number in [*seed_numbers, *chain]}


def test_custom_seeds_add_new_entity_type(spark):
    texts = [
        f"{generate_text(n, 2)} staff badge EMP-{1000 + n}. {generate_text(-n, 2)}"
        for n in range(14)
    ] + ["part EMP-9999"]
    badges = [("badge", f"EMP-{1000 + n}") for n in range(12)]
    seeds_df = create_df(spark, [*badges, (None, None)], "kind string, value string")
    matches = extract_span_texts(
        find_personal_data(create_docs_df(spark, texts), seeds=seeds_df), texts
    )
    assert matches == {("badge", f"EMP-{1000 + n}") for n in range(14)}


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 100_000 + "1a",
        "a" * 300_000 + "@",
        "x@" + "a." * 100_000,
        "😀 a@b.cd " * 5000,
    ]
    rows = (
        find_personal_data(create_docs_df(spark, texts))
        .documents.orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 5000]
    assert list(map(tuple, rows[4].spans)) == searched_plainly(texts[4])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = find_personal_data(
        odd_docs, carry=["doc_id", "value", "spans"]
    ).documents.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(row.value == "own value" and row.spans == [] for row in rows)
    assert find_personal_data(no_docs).documents.collect() == []
