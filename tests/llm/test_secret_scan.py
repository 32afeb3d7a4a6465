"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re

from cellkpi.llm import jobs
from cellkpi.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from cellkpi.runtime.workspace import Output, stage
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_prose

ACCESS = "AKIA" + "TESTONLY" * 2
HEX = "0123456789abcdef" * 2
FAKE_SECRET = "MadeUp0nlyForTh1sTest/NotARealKey+Zz9900"

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def reference_scan_report(text: str | None) -> tuple:
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (regex, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(regex, text or "")
        if len(match[1]) >= min_length
    ]
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(
            ",".join(span[2] for span in sorted(spans)).encode()
        ).hexdigest(),
    )


def test_high_confidence_spans_match_reference_without_python_udfs(
    spark, sample_rows, tmp_path, written_plans
):
    rng = random.Random(0)
    fragments = [
        ACCESS,
        HEX,
        HEX[:16],
        "AKIA",
        "Token",
        "toKen",
        "API_KEY",
        "passwd",
        "abc",
        "😀",
    ]
    fragments += ["=", ": ", '"', " ", "\n", "\n\n", "é", "token=", "secret = '"]
    random_rows = [
        (1_000 + n, "".join(rng.choices(fragments, k=25))) for n in range(400)
    ]
    many_secrets_row = (2_000, f"😀 token={HEX} {generate_prose(0, 9)} " * 3_000)
    rows = [
        *make_edge_case_rows(),
        *sample_rows,
        *random_rows,
        random_rows[0],
        (None, random_rows[1][1]),
        many_secrets_row,
    ]
    Output(spark, str(tmp_path)).table("documents.parquet", documents(spark, rows))
    report = stage(jobs.secret_report(spark, str(tmp_path))).collect()
    assert to_multiset(row[:5] for row in report) == to_multiset(
        (n, *reference_scan_report(text)) for n, text in rows
    )
    for row in report:
        high_confidence = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in HIGH_CONFIDENCE_PATTERNS
        ]
        assert (
            hashlib.sha256(",".join(high_confidence).encode()).hexdigest()
            == row.base_sha256
        )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        f'😀 my_token = "{HEX}"': "assign:5:46,hex:14:46",
        f"API_KEY:{ACCESS} passwd=1234567": "assign:0:28,access:8:28,password:36:43",
        "password=1234567": "",
    }
    Output(spark, str(tmp_path)).table(
        "documents.parquet", documents(spark, enumerate(cases))
    )
    report = jobs.secret_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in report] == list(cases.values())


def test_low_confidence_spans_require_a_nearby_complementary_match(spark):
    cases = {
        FAKE_SECRET: [],
        "user=admin": [],
        "pwd: hunter2": [],
        "see https://example.org/docs and 192.0.2.1": [],
        "user=admin host=db.example.org": [],
        f"{FAKE_SECRET} pwd: hunter2": [],
        f"{ACCESS} {FAKE_SECRET}": [ACCESS, FAKE_SECRET],
        f"{ACCESS}{' ' * 200}{FAKE_SECRET}": [ACCESS, FAKE_SECRET],
        f"{FAKE_SECRET}{' ' * 201}{ACCESS}": [ACCESS],
        f"{ACCESS}\n\n{FAKE_SECRET}": [ACCESS],
        "[one]\nuser=admin\n[two]\npwd=hunter2": [],
        "[one]\nuser=admin\npwd=hunter2\nhost=db:5432": ["admin", "hunter2", "db:5432"],
        "😀 postgres://app:p4ss!@db.example.org:5432/x.": [
            "app",
            "p4ss!",
            "db.example.org:5432/x",
        ],
        "login: admin password=longenough1": ["admin", "longenough1"],
        f"{HEX} at 192.0.2.1:22": [HEX, "192.0.2.1:22"],
    }
    texts = list(cases)
    spans = find_secrets(documents(spark, enumerate(texts))).orderBy("start").collect()
    actual = {text: [] for text in texts}
    for span in spans:
        actual[texts[span.doc_id]].append(texts[span.doc_id][span.start : span.end])
    assert actual == cases
    linked_roles = {span.kind: span.linked_roles for span in spans if span.doc_id == 11}
    assert linked_roles["password"] == ["endpoint", "identifier"] and linked_roles[
        "account"
    ] == ["secret"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        (3, f'é token = "{HEX}" 😀 {ACCESS}'): 'é token = "#" 😀 #',
        (None, HEX): "#",
        (60, f"secret=x{HEX}y.{HEX} end"): "secret=# end",
        (61, f"{HEX}{ACCESS}, user=bob"): "#, user=#",
        (62, f"{'😀' * 3_000}{f'é {ACCESS} ' * 30_000}"): "😀" * 3_000
        + "é # " * 30_000,
    }
    docs = documents(spark, [*make_edge_case_rows(), *cases, (None, HEX)])
    redacted_df = redact_secrets(docs, "#")
    expected = [
        *make_edge_case_rows(),
        *((doc_id, text) for (doc_id, _), text in cases.items()),
        (None, "#"),
    ]
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_input_returns_no_secrets(no_docs):
    assert secret_spans(no_docs).isEmpty()
