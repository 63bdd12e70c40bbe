"""Quality rules whose thresholds follow each language and source.

Two fixed rules reject texts that are too short or mostly repeat themselves.
The other rules compare a text with its peers: quantile sketches of each
measure, one per language and source, give the usual value and spread there,
and a text far above them fails. Sketches merge, so a source with few
documents is judged by its language's merged sketch, and a rare language by
that of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.storage import row_key, stored
from aerotide.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# A group needs so many documents to be judged by its own sketches.
MIN_PEERS = 100
# Larger sketches are more exact; this one errs by about 0.1 % of the ranks.
SKETCH_SIZE = 2048
# A measure fails beyond the median plus SPREADS times its distance to the upper quartile.
SPREADS = 8.0

# Measures with the least spread that counts: below it, peers are taken as equal.
MEASURES = {
    "symbol_share": 0.01,      # symbols for each character in words
    "capital_share": 0.03,     # A to Z for each character in words
    "mark_share": 0.02,        # exclamation and question marks for each character in words
    "dup_line_share": 0.08,    # repeated lines for each line with a word
    "repeat_word_share": 0.03, # words in repeated windows for each word
    "mean_word_chars": 1.0,
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(places: Column) -> Column:
    """How many words the windows at these sorted places cover together."""
    gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_places(windows: Column) -> Column:
    """Places of the windows that occur more than once, sorted."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

    def marked(rows: Column) -> Column:
        def place(row: Column, i: Column) -> Column:
            same = F.coalesce(F.get(rows, i - 1)["hash"] == row["hash"], F.lit(False)) | F.coalesce(
                F.get(rows, i + 1)["hash"] == row["hash"], F.lit(False))
            return F.when(same, row["place"])

        return F.sort_array(F.array_compact(F.transform(rows, place)))

    return _let(ranked, marked)


def _repeat_words(words: Column) -> Column:
    """Words in windows that occur twice or more in the text, the first occurrence included."""
    last = F.size(words) - REPEAT_WINDOW
    windows = F.when(last > 0, F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW))))
    count = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _let(_repeated_places(w), _covered)).otherwise(0))
    return F.coalesce(count, F.lit(0))


def text_measures(text: Column) -> Column:
    """A struct of counts of one text; a null text has no words, lines or characters."""
    body = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(body, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    of_words = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                                              _repeat_words(w).alias("n_repeat_words")))
    parts = F.array(F.struct(of_words.alias("w"), of_lines.alias("l")))
    return F.transform(parts, lambda p: F.struct(
        p["w"]["n_words"].cast("long").alias("n_words"), p["w"]["word_chars"].cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        p["l"]["dup"].cast("long").alias("n_dup_lines"), p["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
        p["l"]["lines"].cast("long").alias("n_lines"), F.regexp_count(body, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(body, F.lit("[!?]")).cast("long").alias("n_marks")))[0]


def _shares(counts: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")

    return counts.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
        "mark_share": share("n_marks", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"), "mean_word_chars": share("word_chars", "n_words")})


def peer_limits(shares: DataFrame, spreads: float = SPREADS, min_peers: int = MIN_PEERS) -> DataFrame:
    """The upper limit of each measure for every language and source.

    Only texts that pass the fixed rules count as peers. A null language or
    source is a group like any other.
    """
    peers = shares.where("not base_failed")
    groups = peers.groupBy("lang", "source").agg(
        F.count("*").alias("peers"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
    merged = [F.sum("peers").alias("peers"), *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]]
    groups = stored(groups, "quality-sketches")
    languages = groups.groupBy("lang").agg(*merged).select(F.col("lang").alias("of_lang"), F.struct("peers", *MEASURES).alias("by_lang"))
    corpus = groups.agg(*merged).select(F.struct("peers", *MEASURES).alias("by_corpus"))
    every = shares.select("lang", "source").distinct()
    known = groups.select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), F.struct("peers", *MEASURES).alias("by_group"))
    joined = (every.join(known, every.lang.eqNullSafe(known.g_lang) & every.source.eqNullSafe(known.g_source), "left")
              .join(languages, every.lang.eqNullSafe(languages.of_lang), "left")
              .join(F.broadcast(corpus)))  # one row

    def limit(measure: str) -> Column:
        sketch = (F.when(F.col("by_group.peers") >= min_peers, F.col("by_group")[measure])
                  .when(F.col("by_lang.peers") >= min_peers, F.col("by_lang")[measure])
                  .otherwise(F.col("by_corpus")[measure]))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return middle + spreads * F.greatest(upper - middle, F.lit(MEASURES[measure]))

    return joined.select("lang", "source", *[limit(m).alias(f"{m}_limit") for m in MEASURES])


def judge_quality(docs: DataFrame, spreads: float = SPREADS, min_peers: int = MIN_PEERS) -> DataFrame:
    """The verdict on each document, with its measures and their limits.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. Returns those but the text, ``doc`` (a key of the row), the
    counts and shares, the limits, base_failed, failed (the measures beyond
    their limits) and kept. Null and empty texts fail the fixed rules. Rows
    given twice get the same verdict.
    """
    counts = docs.select("doc_id", "lang", "source", row_key().alias("doc"), text_measures(F.col("text")).alias("m"))
    shares = stored(_shares(counts.select("doc_id", "lang", "source", "doc", "m.*")).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))),
        "quality-measures")
    limits = peer_limits(shares, spreads, min_peers)
    limits = limits.withColumnsRenamed({"lang": "l_lang", "source": "l_source"})
    judged = shares.join(limits, shares.lang.eqNullSafe(limits.l_lang) & shares.source.eqNullSafe(limits.l_source), "left")
    failed = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"{m}_limit"), F.lit(m)) for m in MEASURES]))
    return judged.drop("l_lang", "l_source").withColumn("failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed") == 0))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents pass the fixed rules and the rules of their language and source."""
    return judge_quality(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that fail; all columns stay."""
    kept = judge_quality(docs).where("kept").select(F.col("doc").alias("_doc"))
    return docs.withColumn("_row", row_key()).join(kept, F.col("_row") == F.col("_doc"), "left_semi").select(*docs.columns)
