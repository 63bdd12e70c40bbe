"""Secret scanning that weighs each credential by who else has it.

Candidates are found in every text; their hashes are then counted over the
whole corpus by distinct repositories and owners. A value that many owners
carry is a documented example; one that stays with an owner or two looks live.

Three strict kinds (assigned passwords, access keys, long hex strings) are
always reported. Looser kinds, which match much that is harmless, are added
only where the value looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.storage import row_key, stored
from aerotide.sources.tables import read_table

# A value with more owners than this is a widely copied example.
LIVE_OWNERS = 2

# Kind -> pattern, the group that holds the value, and its least length.
STRICT = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
# Prefixes that issuers of credentials publish, and credentials inside addresses and key blocks.
LOOSE = {
    "issued": (re.compile(r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|AIza|npm_)[A-Za-z0-9_-]+"), 0, 20),
    "web_token": (re.compile(r"\beyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    "address": (re.compile(r"\b[a-z][a-z0-9+]*://[^\s:/@]+:([^\s:/@]+)@"), 1, 6),
    "key_block": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"), 0, 60),
}
KINDS = {**STRICT, **LOOSE}
# The same matches of the long hex runs, without stopping at every short one.
HEX_RUN = re.compile(r"[0-9a-f]{32,}")

SPANS = "array<struct<start int, kind int, last int, value_start int, value_last int, value long>>"
FOUND = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("last", pa.int32()),
                            ("value_start", pa.int32()), ("value_last", pa.int32()), ("value", pa.int64())]))


def candidates(text: str) -> list[tuple[int, int, int, int, int, int]]:
    """Start, kind, end, bounds of the value and its hash for each candidate, in code points."""
    found = []
    for number, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for match in (HEX_RUN if kind == "hex" else pattern).finditer(text):
            value = match[group]
            if len(value) >= least:
                digest = int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)
                found.append((match.start(), number, match.end(), *match.span(group), digest))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in FOUND.value_type]
    for batch in batches:
        found = [[dict(zip(names, c)) for c in candidates(text or "")] for text in batch.column("text").to_pylist()]
        rest = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, rest), pa.array(found, FOUND)], [*rest, "candidates"])


def find_secrets(docs: DataFrame, repository: Column, owner: Column, live_owners: int = LIVE_OWNERS) -> DataFrame:
    """One row per document with the secrets found in it.

    ``docs`` has ``doc_id`` and ``text``; ``repository`` and ``owner`` are
    expressions over its columns. Returns doc_id, doc (a key of the row) and
    secrets: an array ordered by start, then kind, of start, kind, last
    (exclusive), value_start, value_last, owners, repositories, strict and
    live. Positions count code points.

    Null and empty texts have none. A missing owner or repository counts as
    one of its own. Rows given twice get the same secrets each.
    """
    names = F.array(*map(F.lit, KINDS))
    scanned = stored(
        docs.select("doc_id", row_key().alias("doc"), F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                    F.coalesce(owner.cast("string"), F.lit("")).alias("owner"), "text")
        .mapInArrow(_scan, f"doc_id long, doc long, repository string, owner string, candidates {SPANS}"), "secret-candidates")
    single = scanned.select("doc", "repository", "owner", F.explode("candidates").alias("c")).select("doc", "repository", "owner", "c.*")
    holders = single.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = holders.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    weighed = (single.drop("repository", "owner").distinct().join(spread, "value")
               .withColumns({"strict": F.col("kind") < len(STRICT), "live": F.col("owners") <= live_owners})
               .where("strict or live"))
    listed = weighed.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "last", "value_start", "value_last", "owners", "repositories", "strict", "live"))).alias("secrets"))
    named = F.transform(F.coalesce("secrets", F.array().cast(listed.schema["secrets"].dataType)),
                        lambda s: s.withField("kind", names[s["kind"]]))
    return scanned.select("doc_id", "doc").join(listed, "doc", "left").select("doc_id", "doc", named.alias("secrets"))


def mask_secrets(docs: DataFrame, repository: Column, owner: Column, live_owners: int = LIVE_OWNERS) -> DataFrame:
    """``docs`` with the values of live-looking secrets replaced by ``[SECRET]``; all columns stay."""
    found = find_secrets(docs, repository, owner, live_owners)
    live = found.select(F.col("doc").alias("_doc"), F.filter("secrets", lambda s: s["live"]).alias("_secrets")).where(
        F.size("_secrets") > 0).dropDuplicates(["_doc"])
    # Values may overlap: text resumes after the furthest end so far.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, secret: Column) -> Column:
        first, last = secret["value_start"], secret["value_last"]
        return F.when(first < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], last).alias("at"))).otherwise(
            F.struct(F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, first - done["at"]), F.lit("[SECRET]")).alias("text"),
                     last.alias("at")))

    ordered = F.array_sort("_secrets", lambda a, b: (a["value_start"] - b["value_start"]).cast("int"))
    masked = F.aggregate(ordered, start, step, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    joined = docs.withColumn("_key", row_key()).join(live, F.col("_key") == F.col("_doc"), "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets of every document: counts of the strict kinds, their digest, all spans, and those that look live.

    Sources own the documents, and each document counts as a repository.
    live_owners and live_repositories have a number for each of live_spans.
    """
    found = find_secrets(read_table(spark, base, "documents"), F.col("doc_id"), F.col("source"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["last"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = written(F.filter("secrets", lambda s: s["strict"]))
    live = F.filter("secrets", lambda s: s["live"])
    return found.select("doc_id", *map(count, STRICT), F.sha2(strict.cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
                        written(live).alias("live_spans"), *[F.array_join(live[c].cast("array<string>"), ",").alias(f"live_{c}") for c in ("owners", "repositories")])
