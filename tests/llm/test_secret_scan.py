"""All credentials in these tests are synthetic and grant no access."""

import hashlib
import random
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

from tablewatch.llm.checksums import is_bech32
from tablewatch.llm.secret_scan import GENERIC_RULES, Rule, scan_secrets
from tablewatch.llm.spans import redact
from tests.llm.support import create_docs_df, make_edge_case_rows

BASE62 = digits + ascii_uppercase + ascii_lowercase


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def scan(spark, texts, *rules):
    rows = (
        scan_secrets(create_docs_df(spark, texts), *rules)
        .orderBy("doc_id")
        .select("secrets")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def searched_in_full(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_prefiltered_scan_matches_full_regex_search(spark):
    fragments = [
        "token",
        "TOKEN=",
        "secre",
        "api_key",
        "ApiKey: ",
        "passwd",
        "password = '",
        "ſecret=",
        "toKen=",
    ]
    fragments += [
        "=",
        " ",
        '"',
        ":",
        "AKIA",
        "akia",
        "ABCDEF123456",
        "0123456789abcdef",
        "f" * 15,
    ]
    fragments += ["😀", "é", "x.y-z", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    expected = list(map(searched_in_full, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan(spark, texts, GENERIC_RULES) == expected


def test_structured_secrets_require_valid_format_and_checksum(spark):
    body = "MadeUpForThisTest" + "x" * 13
    token = f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}"
    key_bytes = bytes.fromhex("0488ade4") + bytes(74)
    key_bytes += hashlib.sha256(hashlib.sha256(key_bytes).digest()).digest()[:4]
    wallet_key = encode_base_n(
        int.from_bytes(key_bytes), [c for c in BASE62 if c not in "0OIl"], 111
    )
    age_key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    pem_key = (
        "-----BEGIN EC PRIVATE KEY-----\nbm90IGEga2V5\n-----END EC PRIVATE KEY-----"
    )
    valid_secrets = [token, wallet_key, age_key, pem_key]
    corrupted_secrets = [text[:-8] + "Z" + text[-7:] for text in valid_secrets]
    kinds = ["checked_token", "wallet_key", "age_key", "private_key"]
    assert scan(
        spark, [f"😀 {text}." for text in valid_secrets + corrupted_secrets]
    ) == [
        *([(kind, 2, 2 + len(text))] for kind, text in zip(kinds, valid_secrets)),
        *[[]] * 4,
    ]


def test_bech32_accepts_spec_vector_and_rejects_invalid_checksum():
    assert is_bech32("A12UEL5L") and not is_bech32("A12UEL5A")


def test_custom_rules_and_redaction(spark):
    assert scan(spark, ["a 0101 b 01"], [Rule("bits", "[01]+", run=("01", 3))]) == [
        [("bits", 2, 6)]
    ]
    scanned_df = scan_secrets(
        create_docs_df(
            spark, [f"é token={'a1' * 20} and AKIA{'X' * 16}", "clean", None]
        )
    )
    redacted_rows = (
        scanned_df.orderBy("doc_id").select(redact("text", "secrets")).collect()
    )
    assert [text for (text,) in redacted_rows] == [
        "é [assign] and [access]",
        "clean",
        "",
    ]


def test_scans_long_repetitive_texts_without_truncation(spark):
    texts = ["token" * 200_000, "token=" * 200_000, "z " * 1_000_000 + "f" * 32]
    assert scan(spark, texts) == [
        [],
        [("assign", 0, 1_200_000)],
        [("hex", 2_000_000, 2_000_032)],
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scanned_df = scan_secrets(odd_docs)
    assert scanned_df.columns == [*odd_docs.columns, "secrets"]
    rows = scanned_df.select("doc_id", "secrets").collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert not any(row.secrets for row in rows)
    assert scan_secrets(no_docs).collect() == []
