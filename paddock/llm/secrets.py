"""Credentials left in texts, DataFrame functions only.

Some parts of a credential show what they are: a value assigned to ``password``, an
access key's prefix, a long hexadecimal string. Others are weak evidence alone: an
address, a user name, a random-looking string. Each part has a role (identifier, secret
or endpoint), and a weak one is reported only if a part that complements it lies within
the same scope, a number of characters either side. A part is no evidence for one that it
overlaps, and the path of a link none for any link; a key in a link's query or login is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.spans import SPANS, bind, count, matches, redact, sweep, written

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = rf"(?i:password|passwd|secret|token|api_?key){_VALUE}[A-Za-z0-9+/_.=-]+"


def _long(n: int):
    return lambda value: F.length(value) >= n


def _value_of_12(match: Column) -> Column:
    return F.length(F.regexp_extract(match, rf"^[A-Za-z_]+{_VALUE}([A-Za-z0-9+/_.=-]+)$", 1)) >= 12


def _mixed(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


#: kind: (role, pattern, hint, test of a match)
STRONG = {
    "assign": ("secret", _ASSIGN, r"(?i)(?:passw|secret|token|api_?key)", _value_of_12),
    "access": ("identifier", r"AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14}", _long(18)),
    "hex": ("secret", r"[0-9a-f]{16,}+", "[0-9a-f]{16}", _long(16)),
}
WEAK = {
    "random": ("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+={0,2}", "[A-Za-z0-9+/_-]{24}", _mixed),
    "user": ("identifier", rf"(?i:user(?:name|_id)?|login|account|client_id){_VALUE}[A-Za-z0-9@_.-]{{3,}}+",
             "(?i)(?:user|login|account|client_id)", _long(1)),
    "endpoint": ("endpoint", r"(?:https?|ftp|jdbc:[a-z]+|mongodb|redis|amqp)://[^\x00-\x20\x22\x27<>]++", "://", _long(1)),
}


#: What a random string inside a link is taken for while parts are linked.
_INSIDE = {"path": "secret", "key": "secret"}
_ROLES = {**{kind: role for kind, (role, *_) in {**STRONG, **WEAK}.items()}, **_INSIDE}
_COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}


def _span(kind: Column, part: Column) -> Column:
    return F.struct(kind.alias("kind"), part["start"].alias("start"), part["end"].alias("end"), part["value"].alias("value"))


def _inside_links(parts: Column) -> Column:
    """The parts, in order of their start, with random strings inside a link renamed to ``key`` or ``path``."""
    def named(link: Column, part: Column) -> Column:
        before = F.substring(link["value"], F.lit(1), part["start"] - link["start"])
        login = link["value"].rlike("://[^/?#]*@") & ~before.rlike("://[^/?#]*@")
        return _span(F.when((part["kind"] != "random") | (part["start"] >= link["end"]), part["kind"]).when(
            before.rlike("[?#]") | login, "key").otherwise("path"), part)

    none = F.struct(F.lit("").alias("kind"), F.lit(-1).alias("start"), F.lit(-1).alias("end"), F.lit("").alias("value"))
    return sweep(parts, none, lambda link, part: F.when(part["kind"] == "endpoint", part).otherwise(link), named, SPANS)


def _linked(parts: Column, scope: int) -> Column:
    """The weak ones of the parts, which are in order of their start, that a part before complements.

    One sweep: it remembers where the last two parts of each kind ended, so the cost is in
    proportion to the parts and not to their pairs. Parts of one kind don't overlap, so if the
    last one reaches into a part, the one before it doesn't.
    """
    def joined(state: Column, part: Column) -> Column:
        def near(kind: str) -> Column:
            last, start = state[kind], part["start"]
            clear = F.when(last <= start, last).otherwise(state[f"{kind}_before"])
            own = {"key": "endpoint", "endpoint": "key"}.get(kind)  # a link and the key that it carries
            return start - (clear if own is None else F.when(part["kind"] == own, last).otherwise(clear)) <= scope

        def any_near(role: str) -> Column:
            found = F.lit(False)
            for kind, of in _ROLES.items():
                if of in _COMPLEMENTS[role]:
                    apart = {"path": "endpoint", "endpoint": "path"}.get(kind)
                    found = found | (near(kind) if apart is None else near(kind) & (part["kind"] != apart))
            return found

        role = lambda r: part["kind"].isin([k for k, of in _ROLES.items() if of == r])
        found = F.when(role("secret"), any_near("secret")).when(role("identifier"), any_near("identifier")).otherwise(any_near("endpoint"))
        return F.when(found & part["kind"].isin(*WEAK, *_INSIDE), part)

    def step(state: Column, part: Column) -> Column:
        return F.struct(*[c for k in _ROLES for c in (F.when(part["kind"] == k, part["end"]).otherwise(state[k]).alias(k),
                                                      F.when(part["kind"] == k, state[k]).otherwise(state[f"{k}_before"]).alias(f"{k}_before"))])

    never = F.lit(-(1 << 30))
    start = F.struct(*[never.alias(name) for k in _ROLES for name in (k, f"{k}_before")])
    return F.filter(sweep(parts, start, step, joined, SPANS), lambda s: s.isNotNull())


def _by_start(spans: Column) -> Column:
    order = F.array(*[F.lit(k) for k in (*STRONG, *_INSIDE, *WEAK)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(order, s["kind"]).alias("b"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def find_secrets(docs: DataFrame, scope: int = 300, strong: str = "strong", every: str = "secrets") -> DataFrame:
    """``docs`` with the array ``strong`` and, holding these and the linked weak parts, ``secrets``.

    Both hold spans in order of their start. A NULL or empty text has none, and rows are
    judged one by one, so repeated rows repeat their result. Columns that have the names of
    the two arrays are replaced; ``strong`` and ``every`` choose other names.
    """
    text = F.coalesce("text", F.lit(""))
    found = {kind: matches(text, kind, pattern, hint, keep) for kind, (_, pattern, hint, keep) in {**STRONG, **WEAK}.items()}
    out = docs.withColumn(strong, _by_start(F.concat(*[found[k] for k in STRONG])))
    out = out.withColumn(every, F.concat(strong, *[found[k] for k in WEAK]))
    # A mirrored copy of the spans lets the same sweep look for complements behind a part.
    mirror = lambda spans: F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), (-s["end"]).alias("start"), (-s["start"]).alias("end"), s["value"].alias("value")))

    def linked(parts: Column) -> Column:
        both = _by_start(F.concat(_linked(parts, scope), mirror(_linked(_by_start(mirror(parts)), scope))))
        # A part linked both ways is there twice, one after the other.
        again = lambda last, part: F.when((last["start"] < part["start"]) | (last["kind"] != part["kind"]), part)
        once = F.filter(sweep(both, _span(F.lit(""), F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"), F.lit("").alias("value"))),
                              lambda last, part: part, again, SPANS), lambda s: s.isNotNull())
        return F.transform(once, lambda s: _span(F.when(s["kind"].isin(*_INSIDE), "random").otherwise(s["kind"]), s))

    weak = bind(_inside_links(_by_start(F.col(every))), linked)
    return out.withColumn(every, F.when(F.size(every) > F.size(strong), _by_start(F.concat(strong, weak)))
                          .otherwise(F.col(strong)))


def remove_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind; other texts stay as they are."""
    found = find_secrets(docs, scope, "_strong", "_secrets").withColumn("text", redact(F.col("text"), F.col("_secrets")))
    return found.select(*docs.columns)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and places."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *[count(F.col("strong"), k).alias(f"n_{k}") for k in STRONG],
                        F.sha2(written(F.col("strong")), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
