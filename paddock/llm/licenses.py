"""Licences that texts state, DataFrame functions only.

Sentences are normalised and mapped to the identifiers of what they state. Rules then
match runs of identifiers, the most specific first, and use up what they match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of which every form below has one; sentences without them are not judged.
HINT = (r"(?i:licen[sc]e|permission|redistribut|warrant|public\s+domain|liable|endorse|\b[al]?gpl|creative\s+commons|\bcc0\b"
        r"|attribution[\s-]+(?:non|no|share)|\bcc[\s-]+by[\s-]+(?:nc|sa|nd|[0-9])|\bcc-by\b)|\bCC\s+BY\b")
#: White space that ends a sentence: after a full stop that closes no abbreviation, before a list's next item, or an empty line.
END = (r"(?<=[.!?])(?<!(?i:\b(?:v|ver|vers|no|inc|ltd|co|corp|e\.g|i\.e)\.))\s+"
       r"|(?<=[:;])\s+(?=(?:and\s+)?(?:\(?[0-9a-z][.)]|[*-])\s)|\n\s*\n")
_OTHER = r"(?!general public license|\b[al]?gpl|apache|mozilla|\bmit\b|\bbsd\b|\bisc\b|creative commons|\bcc )"
_LATER = r"(?:\+|[^0-9]*?\b(?:any later version|or (?:any )?(?:later|newer)))"


def _versioned(name: str, number: str, later: str = "") -> str:
    """Form of a licence's name with its version behind it, or before it as in 'version 2 of the'."""
    number = number.replace(".", r"\.") + r"(?:\.0)?(?!\.?[0-9])"
    behind = rf"(?:{name})(?:(?:{_OTHER}[^0-9])*+|(?:{_OTHER}.)*\bv(?:er|ersion)?\.? ?){number}{later}"
    return rf"{behind}|\bv(?:ersion)? ?{number}{later and '(?:' + later + ')?'} of the (?:gnu )?(?:{name}){later}" + (
        rf"|\bv(?:ersion)? ?{number},? or (?:any )?later(?: version)?,? of the (?:gnu )?(?:{name})" if later else "")


_GPL = r"(?<!affero )(?<!lesser )(?<!library )general public license|\bgpl"
_LGPL = r"(?:lesser|library) general public license|\blgpl"
_AGPL = r"affero general public license|\bagpl"
_NC, _SA, _ND = "non ?commercial", "share ?alike", "no ?deriv"
#: Identifiers and forms of normalised sentences. A sentence can state several; of each group the first that fits counts.
SENTENCES = [
    {"Apache2": r"\bapache (?:software )?license,? (?:version |v\.? ?)?2(?:\.0)?(?!\.?[0-9])|license.*\bapache 2\.0\b"},
    *[{f"{short}{number}+": _versioned(name, number, _LATER), f"{short}{number}": _versioned(name, number)}
      for short, name, numbers in (("AGPL", _AGPL, ["3"]), ("LGPL", _LGPL, ["3", "2.1", "2"]), ("GPL", _GPL, ["3", "2"])) for number in numbers],
    {"MPL2": _versioned("mozilla public license", "2")},
    {"CC0": r"\bcc0\b|creative commons zero"},
    {"CC-BY-NC-SA": rf"\bcc by nc sa\b|attribution {_NC} {_SA}"},
    {"CC-BY-NC-ND": rf"\bcc by nc nd\b|attribution {_NC} {_ND}"},
    {"CC-BY-NC": rf"\bcc by nc\b(?! (?:sa|nd)\b)|attribution {_NC}(?! (?:{_SA}|{_ND}))"},
    {"CC-BY-SA": rf"\bcc by sa\b|attribution {_SA}"},
    {"CC-BY-ND": rf"\bcc by nd\b|attribution {_ND}"},
    {"CC-BY": rf"\bcc by\b(?! (?:nc|sa|nd)\b)|creative commons attribution(?! (?:{_NC}|{_SA}|{_ND}))"},
    {"MitName": r"\bmit license\b|spdx license identifier .*\bmit\b"},
    {"BsdName": r"\bbsd license\b"},
    {"IscName": r"\bisc license\b|spdx license identifier .*\bisc\b"},
    {"MitGrant": r"permission is hereby granted, free of charge, to any person obtaining a copy"},
    {"MitNotice": r"the above copyright notice and this permission notice shall be included"},
    {"IscGrant": r"permission to use, copy, modify, and (?:or )?distribute this software for any purpose"},
    {"BsdGrant": r"redistribution and use in source and binary forms, with or without modification, are permitted"},
    {"BsdSource": r"redistributions of source code must retain the above copyright notice"},
    {"BsdBinary": r"redistributions in binary form must reproduce the above copyright notice"},
    {"BsdNames": r"neither the name of .* may be used to endorse or promote products"},
    {"PublicDomain": r"(?:released|dedicated|placed).* public domain"},
    {"AsIs": r"provided as is.*without (?:any )?(?:express or implied )?warrant"},
    {"NoLiability": r"in no event shall .* be liable"},
]
#: Runs of identifiers and the licence that they state, in the order in which they are tried.
RULES = {
    "BsdGrant BsdSource BsdBinary BsdNames": "BSD-3-Clause",
    "BsdGrant BsdSource BsdBinary": "BSD-2-Clause",
    "MitGrant MitNotice": "MIT",
    "IscGrant": "ISC",
    "MitName": "MIT",
    "BsdName": "BSD",
    "IscName": "ISC",
    "Apache2": "Apache-2.0",
    "AGPL3+": "AGPL-3.0-or-later",
    "AGPL3": "AGPL-3.0",
    "LGPL3+": "LGPL-3.0-or-later",
    "LGPL3": "LGPL-3.0",
    "LGPL2.1+": "LGPL-2.1-or-later",
    "LGPL2.1": "LGPL-2.1",
    "LGPL2+": "LGPL-2.0-or-later",
    "LGPL2": "LGPL-2.0",
    "GPL3+": "GPL-3.0-or-later",
    "GPL2+": "GPL-2.0-or-later",
    "GPL3": "GPL-3.0",
    "GPL2": "GPL-2.0",
    "MPL2": "MPL-2.0",
    "CC0": "CC0-1.0",
    "CC-BY-NC-SA": "CC-BY-NC-SA",
    "CC-BY-NC-ND": "CC-BY-NC-ND",
    "CC-BY-NC": "CC-BY-NC",
    "CC-BY-SA": "CC-BY-SA",
    "CC-BY-ND": "CC-BY-ND",
    "CC-BY": "CC-BY",
    "PublicDomain": "public domain",
}


def _first(plain: Column, group: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(plain.rlike(form), name) for name, form in group.items()])


def _identifiers(sentence: Column) -> Column:
    plain = F.regexp_replace(F.lower(sentence), "licence", "license")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}.,+]+", " "))
    # The normalised sentence is an array's only element, so that it is worked out once for all forms.
    found = F.flatten(F.transform(F.array(plain), lambda p: F.array_compact(F.array(*[_first(p, group) for group in SENTENCES]))))
    return F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, f).otherwise(F.array(F.lit("Unknown"))))[0]


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``sentences``, identifiers of its licence sentences in order, and ``licenses``, sorted.

    Sentences that mention licensing in an unknown way are ``Unknown`` and break a run. A
    NULL or empty text has none; rows are judged one by one; columns with the names of the
    two arrays are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.filter(F.split(text, END), lambda s: s.rlike(HINT))
    none = F.array().cast("array<string>")
    found = docs.withColumn("sentences", F.when(text.rlike(HINT), F.flatten(F.transform(parts, _identifiers))).otherwise(none))

    def apply(state: Column, rule: Column) -> Column:
        run = F.concat(F.lit(" "), rule["run"], F.lit(" "))
        return F.when(F.contains(state["rest"], run), F.struct(
            F.replace(state["rest"], run, F.lit(" | ")).alias("rest"),
            F.array_union(state["licenses"], F.array(rule["license"])).alias("licenses"))).otherwise(state)

    rules = F.array(*[F.struct(F.lit(run).alias("run"), F.lit(name).alias("license")) for run, name in RULES.items()])
    start = F.struct(F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")).alias("rest"), none.alias("licenses"))
    rules = F.transform(rules, lambda r: F.struct(F.replace(r["run"], F.lit(" "), F.lit("  ")).alias("run"), r["license"].alias("license")))
    return found.withColumn("licenses", F.when(F.size("sentences") > 0, F.array_sort(F.aggregate(rules, start, apply, lambda s: s["licenses"])))
                            .otherwise(none))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document states."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select("doc_id", "sentences", "licenses")
