"""Personal data in texts and the words that give it away, DataFrame functions only.

Addresses and numbers are found by their form. Words near them can reveal them too: a name
that the corpus shows again and again beside one address tells a reader the address even
when it is blacked out. How much a word discloses is its pointwise mutual information with
the protected value, as a share of that value's own information content. Words above a
threshold are removed as well, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.spans import SPANS, count, matches, redact, written
from paddock.session import materialize

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SIGN = r"[\p{L}\p{M}\p{N}]"
#: A word runs up to white space, without the punctuation around it.
_WORD = rf"{_SIGN}(?:[^\x20\x09-\x0D]*{_SIGN})?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits carry a valid check digit."""
    digits = _digits(value)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


#: kind: (pattern, hint, test of a match). An address starts where its run of characters does.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True)),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
           lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}", _luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
}


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    found = F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)
    return F.array_distinct(F.filter(found, lambda w: F.length(w) > 2))


def _contexts(found: DataFrame, reach: int) -> DataFrame:
    """One row per protected value in a text: copy (equal for equal texts), entity, context and the whole words near it."""
    spans = found.select("copy", "size", F.explode("base").alias("s"))
    # The ends of a text close a word as white space does; the ends of a window don't.
    before = F.concat(F.when(F.col("s.start") <= reach, " ").otherwise(""), "s.before")
    after = F.concat("s.after", F.when(F.col("size") - F.col("s.end") <= reach, " ").otherwise(""))
    whole = lambda side: F.regexp_extract_all(side, F.lit(r"(?<=\s)\S+(?=\s)"), F.lit(0))
    return spans.select("copy", F.lower("s.value").alias("entity"), F.xxhash64("s.before", "s.after").alias("context"),
                        _words(F.array_join(F.concat(whole(before), whole(after)), " ")).alias("words"))


def _spread(docs: DataFrame) -> DataFrame:
    """In how many different texts each word stands. One row a word, so that what it is joined with makes no row for each text."""
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("copy"), _words(F.col("text")).alias("words")).dropDuplicates(["copy"])
    return texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))


def _telling(docs: DataFrame, found: DataFrame, reach: int, least: int, disclosure: float) -> DataFrame:
    """The words that disclose a protected value. All counts are of different texts, so copies weigh nothing in any of them."""
    near = _contexts(found, reach)
    seen = [F.countDistinct("copy").alias("n"), F.countDistinct("context").alias("contexts")]
    values = near.groupBy("entity").agg(*seen).where(F.col("contexts") >= least).select("entity", F.col("n").alias("n_value"))
    pairs = near.select("entity", "copy", "context", F.explode("words").alias("word")).groupBy("entity", "word").agg(*seen)
    both = materialize(pairs.where(F.col("contexts") >= least).select("entity", "word", F.col("n").alias("n_both")).join(values, "entity"))
    total = found.agg(F.countDistinct("copy").alias("n"))
    told = F.log(F.col("n") * F.col("n_both") / (F.col("n_word") * F.col("n_value")))
    return (both.join(_spread(docs), "word").join(F.broadcast(total))  # a single row
            .where((told > 0) & (told >= disclosure * F.log(F.col("n") / F.col("n_value")))).select("word").distinct())


def find_personal_data(docs: DataFrame, reach: int = 60, least: int = 3, disclosure: float = 0.8) -> DataFrame:
    """doc_id, ``row``, ``base`` and ``terms`` of each row of ``docs``; other columns than doc_id and text are ignored.

    ``base`` holds the spans found by form, by kind and start; ``terms`` every occurrence, in
    any text, of words that disclose at least the share ``disclosure`` of a protected value.
    What stands within ``reach`` characters of a value counts as beside it. Only words that
    ``least`` different contexts of the value hold count, so copied passages are no evidence. ``row`` identifies equal rows. A NULL or
    empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(*[matches(text, kind, pattern, hint, keep) for kind, (pattern, hint, keep) in KINDS.items()])
    around = F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.substring(text, F.greatest(s["start"] - reach, F.lit(0)) + 1, F.least(s["start"], F.lit(reach))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(reach)).alias("after")))
    found = materialize(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("copy"), around.alias("base"),
                                    F.length(text).alias("size")))

    telling = materialize(_telling(docs, found, reach, least, disclosure))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    told = materialize(keyed.select("row", F.explode(_words(F.col("text"))).alias("word")).join(telling, "word")
                       .groupBy("row").agg(F.collect_set("word").alias("words")))
    places = matches(F.col("text"), "term", _WORD, ".", lambda v: F.array_contains("words", F.lower(v)))
    terms = keyed.join(told, "row").select("row", F.transform(places, lambda t: F.struct(
        t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end"), F.lower(t["value"]).alias("value"))).alias("terms"))
    terms = terms.dropDuplicates(["row"])
    return found.join(terms, "row", "left").select("doc_id", "row", F.col("base").cast(
        "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>").alias("base"),
        F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def remove_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data and the words that disclose it replaced by their kind in ``text``."""
    bare = lambda c: F.transform(c, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = (find_personal_data(docs, **options).dropDuplicates(["row"])
             .select(F.col("row").alias("_row"), F.concat(bare("base"), bare("terms")).alias("_spans")).where(F.size("_spans") > 0))
    rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64("doc_id", "text").alias("_key"))
    joined = rows.join(found, F.expr("_key = _row"), "left").withColumn("_text", F.col("_doc")["text"])
    cut = F.when(F.col("_row").isNull(), F.col("_text")).otherwise(redact(F.col("_text"), F.col("_spans")))
    return joined.select(*[(cut if c == "text" else F.col("_doc")[c]).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and places."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base, terms = written(F.col("base")), written(F.col("terms"))
    return found.select("doc_id", *[count(F.col("base"), k).alias(f"n_{k}") for k in KINDS], F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.when(base != "", base), F.when(terms != "", terms)).alias("spans"))
