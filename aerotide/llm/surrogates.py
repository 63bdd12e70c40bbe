"""Replacement of personal data by keyed surrogates.

Addresses, phone numbers, card numbers, IP addresses and names are found by
pattern; a name by its title, an introduction or the mail address after it.
Further mentions of its words in the same document are found too. Each different entity of the corpus gets one surrogate,
drawn from a keyed hash, and every mention of it gets that surrogate in the
mention's own format, so a reader can still tell who is who:

- digits stay digits and letters stay letters of the same script; card numbers
  keep a valid check digit if they had one, phone numbers their country code;
- titles stay, and so does the last letter of a name, which carries gender in
  many languages;
- no two entities share a surrogate, and none equals a value of the corpus.
  Draws that collide are repeated.

Without the key nobody can link a surrogate to its original.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.storage import row_key, stored
from aerotide.sources.tables import read_table

KEY_SETTING = "spark.aerotide.surrogateKey"

TITLES = ("Mr|Mrs|Ms|Miss|Mx|Sir|Dr|Doctor|Prof|Professor|Herr|Herrn|Frau|Doktor|Professorin|Monsieur|Madame|Mademoiselle|Mme|Mlle|Docteur|"
          "Señor|Señora|Señorita|Sr|Sra|Srta|Dra|Doctora|Profesor|Profesora|Signor|Signora|Dott|"
          "κύριος|κυρία|Κύριος|Κυρία|պարոն|տիկին|Պարոն|Տիկին|"
          "господин|госпожа|Господин|Госпожа|доктор|Доктор|профессор|Профессор")
INTRODUCTIONS = "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Phone numbers without parentheses: in groups after a country code, after a plain area code, or after a leading 0.
ABROAD = r"\+(?=(?:[ .-]?\d){8})\d{1,3}[ .-]\d{1,5}(?:[ .-]\d{2,8}){1,4}"
PLAIN = r"[2-9]\d\d[ .-]\d{3}[ .-]\d{4}"
# Social security numbers are treated as phone numbers are.
SOCIAL = r"\d{3}-\d\d-\d{4}"
TRUNK = (r"(?!0\d[./-](?:19|20)\d\d )0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d[ .-]\d{3}[ .-]\d\d[ .-]\d\d"
         r"|\d{0,3}[ ./-]\d{3,4}[ .-]\d{3,4}|\d{1,4}[ ./-]\d{5,8})")
# In order of preference where two could begin at one place. Each begins with a
# cheap look at the next character, as most places begin none of them.
PATTERNS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": rf"(?=\d)(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\w)",
    "phone": (r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|(?<=\d[ .-])(?!\d{3}[ .]\d{3}[ .]\d{3}(?!\d))\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w)"
              rf"|\+\d{{8,15}}(?!\w)|{ABROAD}(?!\w)|(?<!\w)(?<!\d[.,/:-])(?:{PLAIN}|{SOCIAL}|{TRUNK})(?!\w))"),
    "card": r"(?=\d)(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "name": (rf"(?=\p{{Lu}})(?:(?<=[\p{{L}}.] )(?<=(?<!\p{{L}})(?:(?:{TITLES})\.?|{INTRODUCTIONS}) )(?!(?:{TITLES})(?!\p{{L}}))"
             r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?|(?<!\p{L})\p{Lu}\p{L}++(?: \p{Lu}\p{L}++){1,2}(?= <[^\s<>@]{1,64}@))"),
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Words that often begin a sentence; alone they name nobody, even if one stood after a title.
COMMON = ("The|This|That|These|Those|There|Then|An|He|She|It|We|They|You|His|Her|In|On|At|But|And|If|When|As|For|To|Is|"
          "Der|Die|Das|Er|Sie|Es|Wir|Ein|Eine|Und|Aber|Im|Le|La|Les|Il|Elle|Un|Une|El|Los|Las|Una|Он|Она|Они|Мы|Это|На|Но|По")
# In documents with names, also every capitalised word that could repeat one.
ANY_OR_WORD = rf"{ANY}|(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{COMMON})(?!\p{{L}}))\p{{Lu}}\p{{L}}++(?![A-Za-z0-9._%+-]*+@)"
NUMBERS = ("phone", "card")

# Letters that may stand for each other: consonants and vowels of each script that writes names with capitals.
# Other letters of a script, such as accented ones, are replaced by its vowels.
LETTERS = {
    "Latin": ("bcdfghjklmnpqrstvwxz", "aeiouy"),
    "Cyrillic": ("бвгджзклмнпрстфхцчш", "аеиоуыэюя"),
    "Greek": ("βγδζθκλμνξπρστφχψ", "αεηιουω"),
    "Armenian": ("բգդզթժլխծկհձղճմնշչպջռսվտրցփքֆ", "աեէըիոօ"),
}


def _kind(value: Column) -> Column:
    kinds = [(F.contains(value, F.lit("@")), "email"), (value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), "ip"),
             (value.rlike(r"^\p{L}"), "name"), (value.rlike(r"^\d([ -]?\d){12,18}$"), "card")]
    return reduce(lambda done, k: F.when(k[0], F.lit(k[1])).otherwise(done), reversed(kinds), F.lit("phone"))


def _identity(kind: Column, value: Column) -> Column:
    """What mentions of one entity share: digits of numbers, small letters of names and addresses."""
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def _check_sum(digits: Column) -> Column:
    """The sum whose remainder by 10 is 0 for a valid card number."""
    places = F.reverse(F.split(digits, ""))

    def worth(digit: Column, place: Column) -> Column:
        double = 2 * digit.cast("int")
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b)


def _draw(kind: Column, value: Column, country: Column, attempt: int, key: str) -> Column:
    """A surrogate for an entity: character by character, from a keyed digest of all of it."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, F.lit(attempt)).cast("binary"), 256)

    def pick(alphabet: str, place: Column) -> Column:
        return F.substring(F.lit(alphabet), F.pmod(F.xxhash64(digest, place), F.lit(len(alphabet))).cast("int") + 1, F.lit(1))

    last = F.length(value) - 1
    kept = F.when(kind == "phone", country).when(kind == "card", 1).otherwise(0)
    tail = F.when(kind == "name", last).when(kind == "email", last - F.length(F.substring_index(value, ".", -1))).otherwise(last + 1)

    def character(c: Column, place: Column) -> Column:
        swapped = F.when(c.between("0", "9"), pick("0123456789", place))
        for letters in sum(LETTERS.values(), ()):
            swapped = swapped.when(F.contains(F.lit(letters), c), pick(letters, place))
        for script, (_, vowels) in LETTERS.items():
            swapped = swapped.when(c.rlike(rf"\p{{Is{script}}}"), pick(vowels, place))
        return F.when((place < kept) | (place >= tail), c).otherwise(swapped.when(c.rlike(r"\p{L}"), pick(LETTERS["Latin"][1], place)).otherwise(c))

    text = F.array_join(F.transform(F.split(value, ""), character), "")
    # A few letters more once draws keep colliding: short names have few equals.
    def more(script: str) -> Column:
        return F.concat(*[pick(LETTERS[script][i % 2], F.lit(-1 - i)) for i in range(2 * max(0, attempt - 1))], F.lit(""))

    extra = reduce(lambda done, script: F.when(value.rlike(rf"^\p{{Is{script}}}"), more(script)).otherwise(done), LETTERS, more("Latin"))
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda o, i: (F.pmod(F.xxhash64(digest, i), F.lit(254)) + 1).cast("string")), ".")
    body = F.substring(text, F.lit(1), F.length(text) - 1)
    # The last digit mends the check sum.
    repaired = F.concat(body, F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    return (F.when(kind == "ip", octets).when((kind == "card") & (_check_sum(value) % 10 == 0), repaired)
            .when(kind.isin("name", "email"), F.concat(extra, text)).otherwise(text))


def _formatted(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate as this mention writes its entity."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    filled = F.aggregate(F.split(mention, ""), start, lambda done, c: F.when(
        c.between("0", "9"), F.struct(F.concat(done["text"], F.substring(surrogate, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))), lambda done: done["text"])
    first = F.substring(mention, 1, 1)
    return (F.when(kind.isin(*NUMBERS), filled).when((F.upper(mention) == mention) & (F.lower(mention) != mention), F.upper(surrogate))
            .when(F.lower(first) != first, F.concat(F.upper(F.substring(surrogate, 1, 1)), F.substring(surrogate, F.lit(2), F.length(surrogate))))
            .otherwise(surrogate))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each different (kind, value), none shared and none among the values.

    ``entities`` has kind, value and country (leading digits to keep) once each.
    """
    waiting, settled = entities, None
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    attempt = 0
    while True:
        drawn = waiting.withColumn("surrogate", _draw(F.col("kind"), F.col("value"), F.col("country"), attempt, key))
        # Of entities that draw the same surrogate the first keeps it.
        winners = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("winner")).join(taken, ["kind", "surrogate"], "left_anti")
        tried = stored(drawn.join(winners, ["kind", "surrogate"], "left").select(
            "kind", "value", "country", "surrogate", F.coalesce(F.col("winner") == F.col("value"), F.lit(False)).alias("won")), "surrogates")
        won = tried.where("won").select("kind", "value", "surrogate")
        settled = won if settled is None else settled.unionByName(won)
        waiting = tried.where("not won").drop("surrogate", "won")
        if waiting.isEmpty():
            return settled
        taken = taken.unionByName(won.select("kind", "surrogate"))
        attempt += 1


def _mentions(keyed: DataFrame, pattern: str) -> DataFrame:
    """What ``pattern`` finds in each different row, by place; each word of a name is a mention of its own."""
    hits = F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("place", "hit")
    found = keyed.select("_row", hits).dropDuplicates(["_row", "place"]).withColumn("kind", _kind(F.col("hit")))
    # So a family name keeps its surrogate beside any first name.
    words = F.when(F.col("kind") == "name", F.split("hit", " ")).otherwise(F.array("hit"))
    country = F.length(F.regexp_extract("mention", r"^\+(\d{1,3})\D", 1))
    return found.select("_row", "place", "kind", F.posexplode(words).alias("word", "mention")).withColumns(
        {"value": _identity(F.col("kind"), F.col("mention")), "country": country})


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of mentions.

    All columns stay; one called n_replaced is overwritten. Null and empty
    texts stay as they are. Rows may repeat, share an id or lack one.
    """
    # Names no caller would use, as all columns of the documents stay.
    keyed = docs.drop("n_replaced").withColumn("_row", row_key())
    mentions = stored(_mentions(keyed, ANY), "personal-data")
    entities = mentions.groupBy("kind", "value").agg(F.max("country").alias("country"))
    surrogates = assign_surrogates(entities, key)
    names = mentions.where("kind = 'name'").select("_row", "value", F.lit(True).alias("known")).distinct()
    named = names.select("_row").distinct()
    words = stored(_mentions(keyed.join(named, "_row", "left_semi"), ANY_OR_WORD).join(names, ["_row", "value"], "left")
                   .withColumn("known", F.coalesce("known", F.col("kind") != "name")), "named-documents")
    known = mentions.join(named, "_row", "left_anti").withColumn("named", F.lit(False)).unionByName(
        words.where("known").drop("known").withColumn("named", F.lit(True)))
    new = known.join(surrogates, ["kind", "value"]).select(
        "_row", "place", "named", "word", _formatted(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("new"), F.lit(1).alias("replaced"))
    kept = words.where("not known").select("_row", "place", F.lit(True).alias("named"), "word", F.col("mention").alias("new"), F.lit(0).alias("replaced"))
    written = new.unionByName(kept).groupBy("_row", "place", "named").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("word", "new")))["new"], " ").alias("new"), F.max("replaced").alias("replaced"))
    lists = written.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("_new"),
                                        F.max("named").alias("_named"), F.sum("replaced").alias("_replaced"))

    def rebuilt(pattern: str) -> Column:
        between = F.split("text", pattern, -1)
        return F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get("_new", i)["new"], F.lit("")))), "")

    return keyed.join(lists, "_row", "left").withColumns({
        "text": F.when(F.col("_new").isNull(), F.col("text")).when(F.col("_named"), rebuilt(ANY_OR_WORD)).otherwise(rebuilt(ANY)),
        "n_replaced": F.coalesce("_replaced", F.lit(0)).cast("long"),
    }).select(*[c for c in docs.columns if c != "n_replaced"], "n_replaced")


def documents_with_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their personal data replaced, keyed by the session's surrogate key.

    Without one a random key is drawn for this call, so nobody can repeat the
    draws, and another call gives other surrogates.
    """
    key = spark.conf.get(KEY_SETTING, None) or token_hex(32)
    return replace_personal_data(read_table(spark, base, "documents"), key)
