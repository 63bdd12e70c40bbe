"""Secret scanning on made-up credentials, none of them real."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from aerotide.llm.secrets import document_secrets, find_secrets, mask_secrets
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, made_up_docs

KEY = "AKIA" + "ABCDEFGH23456789"  # made up for the test
EXAMPLE = "deadbeef" * 5           # made up for the test
ISSUED = "ghp_" + "x1Y2z3" * 6     # made up for the test


def expected_strict(text):
    """Each kind spelled out again, matched leftmost without overlap."""
    rules = [("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, rule, group, least) in enumerate(rules)
             for m in re.finditer(rule, text) if len(m[group]) >= least]
    return [s for _, _, s in sorted(spans)]


ROWS = [
    (1, f"é🙂 {KEY} PassWord = 'hunter2hunter2' x", "en", "a", 1),
    (2, f"toKen={EXAMPLE}", "en", "a", 1), (3, f"say {EXAMPLE}", "en", "b", 1), (4, EXAMPLE, "en", "c", 1),
    (5, "password: secret: abcdefghijk", None, None, None),  # the first match takes "secret" and fails
    (6, f"{ISSUED} and http://me:pa55word@host/", "de", "a", 1), (7, None, None, None, None), (8, "", "en", "a", 0),
    (None, "api_key=0123456789", "en", "d", 1), (1, f"{KEY} again", "en", "a", 1), (1, f"{KEY} again", "en", "a", 1),
    (9, "to\u212aen=abcdefghij \u017fecret=abcdefghij", "en", "a", 1),  # letters that only fold to ASCII
]


def found_rows(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    return docs, find_secrets(docs, F.col("doc_id"), F.col("source"))


def test_strict_kinds_and_ownership(spark):
    _, found = found_rows(spark, ROWS)
    actual = sorted((str(r.doc_id), [f"{s.kind}:{s.start}:{s.last}" for s in r.secrets if s.strict]) for r in found.collect())
    assert actual == sorted((str(i), expected_strict(t or "")) for i, t, *_ in ROWS)
    secrets = {(r.doc_id, s.kind): s for r in found.collect() for s in r.secrets}
    assert secrets[1, "access"].live and secrets[1, "access"].owners == 1
    assert not secrets[3, "hex"].live and secrets[3, "hex"].owners == 3 and secrets[3, "hex"].repositories == 3
    assert {k for i, k in secrets if i == 6} == {"issued", "address"}


def test_only_live_values_are_masked(spark):
    docs, _ = found_rows(spark, ROWS)
    masked = mask_secrets(docs, F.col("doc_id"), F.col("source"))
    assert masked.columns == docs.columns and masked.count() == len(ROWS)
    texts = {(r.doc_id, r.text) for r in masked.collect()}
    assert (1, "é🙂 [SECRET] PassWord = '[SECRET]' x") in texts
    assert (3, f"say {EXAMPLE}") in texts and (7, None) in texts and (8, "") in texts
    assert (6, "[SECRET] and http://me:[SECRET]@host/") in texts


def test_digests(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(small_dir + "/documents.parquet").collect()}
    rows = document_secrets(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = expected_strict(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) | {""}
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]


def test_live_spans_are_told_from_examples(spark, tmp_path):
    spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).where("doc_id in (3, 6, 8)").collect()}
    assert rows[3].spans == "hex:4:44" and rows[3].live_spans == rows[3].live_owners == rows[8].live_spans == ""
    assert rows[6].live_spans == rows[6].spans != "" and rows[6].live_owners == rows[6].live_repositories == "1,1"


def test_odd_and_empty_tables(spark):
    pairs = made_up_docs(7)
    assert find_secrets(documents(spark, pairs), F.col("doc_id"), F.col("source")).count() == len(pairs)
    assert find_secrets(documents(spark, []), F.col("doc_id"), F.col("source")).collect() == []
