"""Quality measures against plain counts, and verdicts that follow the peers."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from aerotide.llm.quality import judge_quality, keep_good_documents, quality_verdicts
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, made_up_docs

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_counts(spark, small_dir):
    pairs = made_up_docs(1, vocabulary=3) + made_up_docs(2) + [(None, "a#b *\na#b *\n a#b *\n" * 9), (7, "é🙂 " * 30)]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = judge_quality(documents(spark, pairs).withColumn("doc", F.lit(1)).withColumn("peers", F.lit(1))).collect()
    assert sorted(((r.doc_id, *(r[n] for n in names)) for r in found), key=str) == sorted(((i, *plain_counts(t)) for i, t in pairs), key=str)
    texts = {r.doc_id: r.text for r in spark.read.parquet(small_dir + "/documents.parquet").collect()}
    for row in quality_verdicts(spark, small_dir).collect():
        assert tuple(row[n] for n in names) == plain_counts(texts[row.doc_id])
        assert not (row.base_failed and row.kept)


def test_limits_follow_the_source(spark):
    plain = [f"{' '.join(f'word{i}x{j}' for j in range(30))} end" for i in range(120)]
    coded = [" ".join(f"<{w}>" for w in t.split()) for t in plain]
    rows = [(i, t, "en", "prose", 0) for i, t in enumerate(plain)] + [(1000 + i, t, "en", "markup", 0) for i, t in enumerate(coded)]
    rows += [(5000, coded[0] + " x", "en", "prose", 0), (5001, plain[0] + " x", "en", "prose", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    verdict = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert verdict[5000].failed == ["symbol_share"] and verdict[5001].kept
    assert all(r.kept for i, r in verdict.items() if i != 5000)  # markup is usual in its source
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(verdict) - {5000}


def test_empty_table(spark):
    assert judge_quality(documents(spark, [])).collect() == []
