"""Tests for secret detection in code, configuration and prose. All credentials are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hertzline.llm.queries import secret_spans
from hertzline.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm.corpus import documents, edge_case_rows
from tests.support import rows, values

TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "ABCDEF12",
    "0123abcd",
    *'=: "😀\n',
]
ADVERSARIAL_FRAGMENTS = [
    "token=",
    'a="',
    "a:",
    "a = a + a\n",
    'a="""',
    "<a>",
    "x",
    '"a=" ',
]


def get_lexer_findings(text):
    return [
        (f.kind, text[f.start : f.end])
        for f in scan_text(text)
        if f.kind not in SECRET_PATTERNS
    ]


def find_known_patterns(text, whole_matches=False):
    sensitive_names = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""(?ai)({sensitive_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, database=None, max_examples=500)
def test_detects_all_known_patterns(text):
    assert [
        finding[:3] for finding in scan_text(text) if finding.kind in SECRET_PATTERNS
    ] == find_known_patterns(text)


@pytest.mark.parametrize(
    "text, secret",
    [
        ("db_password = 'tr0ub4dor'", "tr0ub4dor"),
        ('It\'s here: const clientSecret: string = "a \\"b\\" c9";', 'a \\"b\\" c9'),
        ('{"user":"bob","privateKey":"zz9-plural"}', "zz9-plural"),
        ('settings["AUTH_TOKEN"] = b"q1w2e3r4"', "q1w2e3r4"),
        ("database:\n  pwd: s3cr3t!x\n", "s3cr3t!x"),
        ("export SIGNING_KEY=k3y+with/pad==\n", "k3y+with/pad=="),
        ("$passphrase => `correct horse`", "correct horse"),
        ('masterKey := """line one\nline 2"""', "line one\nline 2"),
        ("<config><password>hunter22</password></config>", "hunter22"),
        ('dsn = "Server=db;Pwd=hunter22;User=bob"', "hunter22"),
        ("link=https://example.org/?page=2&access_token=t0k3nv&x=1", "t0k3nv"),
        ("run --db-password=hunter22 now", "hunter22"),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, secret):
    assert get_lexer_findings(text) == [("literal", secret)]


@pytest.mark.parametrize(
    "text, secrets",
    [
        ('a = "hunter22"\nb = a\npassword = b', ["hunter22"]),
        (
            'a = "old-value1"\na = "new-value2"\ntoken = a\na = "later-3"',
            ["new-value2"],
        ),
        ('x = "ab1"; y = "cd2"; api_key = x + y', ["ab1", "cd2"]),
        ('BASE=zx81spec\nDB_PASSWORD="${BASE}"', ["zx81spec"]),
        ("secret: ${later}\nlater: zx81spec", ["zx81spec"]),
        ('password = shared = "hunter22"', ["hunter22"]),
        ('k = "ab1"\nk += "cd2"\nconnect(password=k)', ["ab1", "cd2"]),
    ],
)
def test_propagates_constants_to_sensitive_names(text, secrets):
    assert get_lexer_findings(text) == [("constant", secret) for secret in secrets]


@pytest.mark.parametrize(
    "text",
    [
        "The secret: nobody really knows.",
        'password = os.environ["DB_PASSWORD1"]',
        'token = fetch2("account9")',
        'if password == "compared1":',
        'token_url = "https://example.org/v2"',
        'password = "${FROM_VAULT}"; secret = "<your secret>"; pwd = "********"; pass = "a1"',
        'tokenizer = "word-bpe-49"; sort_key = "created_at1"; greeting = "hunter22"',
        "a = b\nb = a\npassword = a",
    ],
)
def test_benign_text_has_no_false_positives(text):
    assert get_lexer_findings(text) == []


@pytest.mark.parametrize("piece", ADVERSARIAL_FRAGMENTS)
def test_scans_adversarial_text_in_linear_time(piece):
    start_time = time.process_time()
    scan_text('a = "x1"\n' + piece * 20_000 + "\ntoken = a")
    assert time.process_time() - start_time < 10


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        '😀 token = "0123456789abcdef01!" and AKIA' + "A1" * 8,
        "clean: text",
        "",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    expected = ['😀 token = "[REDACTED]" and [REDACTED]', *texts[1:]]
    assert values(redacted_df, "doc_id", "text") == list(enumerate(expected))
    assert not any(row["secrets"] for row in rows(find_secrets(redacted_df)))


def test_edge_case_rows_are_preserved_and_fully_scanned(spark):
    long_text = "word " * 500_000 + 'pwd = "hunter22"'
    result_rows = rows(find_secrets(documents(spark, [*edge_case_rows(), long_text])))
    assert len(result_rows) == len(edge_case_rows()) + 1
    assert [secret for row in result_rows for secret in row["secrets"]] == [
        {
            "kind": "literal",
            "start": 2_500_007,
            "end": 2_500_015,
            "name": "pwd",
            "score": 0.8,
        }
    ]


def test_reported_assignment_span_covers_full_match(spark, tmp_path):
    texts = ['😀 Token = "0123456789abcdef"', "a_long_api_key = short", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_rows = sorted(
        rows(secret_spans(spark, str(tmp_path))), key=lambda row: row["doc_id"]
    )
    digests = [
        hashlib.sha256(base_spans).hexdigest()
        for base_spans in (b"assign:2:27,hex:11:27", b"", b"")
    ]
    assert [row["base_sha256"] for row in result_rows] == digests
    assert result_rows[0]["spans"] == "assign:2:27,hex:11:27,literal:11:27"


def test_stored_corpus_digests_match_reference(spark, data_dir, stored_documents):
    result_rows = rows(secret_spans(spark, data_dir))
    assert len(result_rows) == len(stored_documents) and any(
        row["n_assign"] for row in result_rows
    )
    for row in result_rows:
        text = stored_documents[row["doc_id"]]["text"]
        spans = [
            "{}:{}:{}".format(*span)
            for span in find_known_patterns(text, whole_matches=True)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))
