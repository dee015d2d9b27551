"""Find licence statements in texts with ordered signature rules.

A text is read as words: runs of ASCII letters, digits and non-ASCII
characters, lower-cased. Each rule is a regular expression over words with a
priority: licences by name, and by sentences of their own text. Rules run only on texts that hold their keyword. A detection that
lies inside one of the same or a higher priority is suppressed, so "GNU Lesser
General Public License" does not also report the GPL.

Everything is one narrow pass of SQL functions: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import unused

#: Phrases that always count, wherever their words stand together: label and phrase.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: label | keyword that every match holds as whole words | name as a pattern over words.
LICENSES = """
mit | mit | mit( x11| expat)? licen[cs]e
mit-0 | mit | mit( no attribution| 0) licen[cs]e
apache-1.1 | apache | apache( software)? licen[cs]e( version| v)? 1 1
apache-2 | apache | apache( software)?( licen[cs]e)?( version| v)? (2|v2)( 0)?( licen[cs]e)?
apache | apache | apache( software)? licen[cs]e
gpl-1 | general public | (gnu )?general public licen[cs]e( gpl)?( as published by the free software foundation)?( either)?( version| v)? 1
gpl-2 | general public | (gnu )?general public licen[cs]e( gpl)?( as published by the free software foundation)?( either)?( version| v)? 2
gpl-3 | general public | (gnu )?general public licen[cs]e( gpl)?( as published by the free software foundation)?( either)?( version| v)? 3
gpl-2 | gpl | (gnu )?gpl( version| v)? (2|v2)( 0)?( only| or later)?
gpl-3 | gpl | (gnu )?gpl( version| v)? (3|v3)( 0)?( only| or later)?
gpl-2 | gplv2 | (gnu )?gplv2
gpl-3 | gplv3 | (gnu )?gplv3
gpl | general public | gnu general public licen[cs]e
gpl | gnu gpl | gnu gpl
lgpl-2 | lesser general | (gnu )?lesser general public licen[cs]e( lgpl)?( either)?( version| v)? 2( 0| 1)?
lgpl-2 | library general | (gnu )?library general public licen[cs]e( lgpl)?( either)?( version| v)? 2( 0| 1)?
lgpl-3 | lesser general | (gnu )?lesser general public licen[cs]e( lgpl)?( either)?( version| v)? 3( 0)?
lgpl-2 | lgpl | (gnu )?lgpl( version| v)? (2|v2)( 0| 1)?( only| or later)?
lgpl-3 | lgpl | (gnu )?lgpl( version| v)? (3|v3)( 0)?( only| or later)?
lgpl | lesser general | (gnu )?lesser general public licen[cs]e
agpl-3 | affero general | (gnu )?affero general public licen[cs]e( agpl)?( either)?( version| v)? 3( 0)?
agpl-3 | agpl | (gnu )?agpl( version| v)? (3|v3)( 0)?( only| or later)?
agpl | affero general | (gnu )?affero general public licen[cs]e
gfdl | free documentation | (gnu )?free documentation licen[cs]e( version| v)?( 1)?( 1| 2| 3)?
bsd-2 | bsd | (bsd 2 clause|2 clause bsd|simplified bsd)( licen[cs]e)?
bsd-2 | freebsd | freebsd( licen[cs]e)?
bsd-3 | bsd | (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)?
bsd-3-clear | bsd | bsd 3 clause clear( licen[cs]e)?
bsd-4 | bsd | (bsd 4 clause|4 clause bsd|original bsd)( licen[cs]e)?
bsd-0 | bsd | (bsd zero clause|zero clause bsd)( licen[cs]e)?
bsd-0 | 0bsd | 0bsd( licen[cs]e)?
bsd | bsd | bsd (style )?licen[cs]e
bsd | berkeley software | berkeley software distribution (style )?licen[cs]e
isc | isc | isc licen[cs]e
zlib | zlib | zlib( libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e( version| v)?( 1| 2)?
libpng | png reference | png reference library licen[cs]e( version| v)?( 1| 2)?
openssl | openssl | openssl licen[cs]e
curl | curl | curl licen[cs]e
ntp | ntp | ntp licen[cs]e
x11 | x11 | x11 licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa( open source)? licen[cs]e
boost-1 | boost software | boost software licen[cs]e( version| v)?( 1)?( 0)?
mpl-1 | mozilla public | mozilla public licen[cs]e( mpl)?( version| v)? 1( 0| 1)?
mpl-2 | mozilla public | mozilla public licen[cs]e( mpl)?( version| v)? 2( 0)?
mpl | mozilla public | mozilla public licen[cs]e
epl-1 | eclipse public | eclipse public licen[cs]e( epl)?( version| v)? 1( 0)?
epl-2 | eclipse public | eclipse public licen[cs]e( epl)?( version| v)? 2( 0)?
epl | eclipse public | eclipse public licen[cs]e
cddl-1 | common development | common development and distribution licen[cs]e( cddl)?( version| v)?( 1)?( 0| 1)?
cpl-1 | common public | common public licen[cs]e( version| v)?( 1)?( 0)?
eupl | european union public | european union public licen[cs]e( version| v)?( 1)?( 0| 1| 2)?
artistic-1 | artistic | artistic licen[cs]e( version| v)? 1( 0)?
artistic-2 | artistic | artistic licen[cs]e( version| v)? 2( 0)?
artistic | artistic | artistic licen[cs]e
python-2 | python | python( software foundation)? licen[cs]e( version| v)?( 2)?( 0)?
php-3 | php | php licen[cs]e( version| v)?( 3)?( 0| 01)?
ruby | ruby | ruby licen[cs]e
perl | same terms | (the )?same terms as perl( itself)?
w3c | w3c | w3c software( notice and)? licen[cs]e
ms-pl | microsoft public | microsoft public licen[cs]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl( licen[cs]e)?
beerware | beerware | beerware licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | open font | (sil )?open font licen[cs]e( version| v)?( 1)?( 1)?
odbl-1 | open database | open database licen[cs]e( odbl)?( version| v)?( 1)?( 0)?
odc-by-1 | attribution | open data commons attribution licen[cs]e( version| v)?( 1)?( 0)?
pddl-1 | public domain dedication | public domain dedication and licen[cs]e( version| v)?( 1)?( 0)?
public-domain | public domain | (released|dedicated|placed|is)( into| to| in)? the public domain
cc0-1 | cc0 | (creative commons )?cc0( 1 0)?( universal)?( licen[cs]e)?
cc0-1 | creative commons | creative commons zero( licen[cs]e)?( 1 0)?( universal)?
cc-by | cc by | (creative commons )?cc by( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-sa | cc by | (creative commons )?cc by sa( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nd | cc by | (creative commons )?cc by nd( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nc | cc by | (creative commons )?cc by nc( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nc-sa | cc by | (creative commons )?cc by nc sa( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nc-nd | cc by | (creative commons )?cc by nc nd( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by | creative commons | creative commons attribution( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-sa | creative commons | creative commons attribution share ?alike( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nc | creative commons | creative commons attribution non ?commercial( licen[cs]e)?( 1 0| 2 0| 2 5| 3 0| 4 0)?
proprietary | all rights | all rights reserved( no licen[cs]e( is)? granted)
openrail | openrail | (bigscience )?openrail( m)?( licen[cs]e)?
"""

#: Sentences of licence texts, which tell a licence that nothing names: label | priority | keyword | words; ~ stands for some others.
SENTENCES = """
mit | 2 | hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
boost-1 | 2 | hereby granted free of charge | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
isc | 2 | with or without fee | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
postgresql | 2 | without a written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd-4 | 1 | all advertising materials | redistribution and use in source and binary forms with or without modification are permitted~ all advertising materials mentioning features~ endorse or promote products
bsd-3 | 2 | endorse or promote products | redistribution and use in source and binary forms with or without modification are permitted~ endorse or promote products
bsd-2 | 3 | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
zlib | 2 | altered source versions | in no event will the authors be held liable for any damages~ altered source versions must be plainly marked
apache-2 | 2 | each contributor hereby grants | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e
unlicense | 2 | free and unencumbered software | free and unencumbered software released into the public domain
"""
OTHERS = 200  # words that ~ stands for at most

#: Ways to refer to a licence, most binding first: score and words before the name.
FORMS = (
    (1.0, "spdx license identifier "),
    (0.9, "(licen[cs]ed|released|distributed|available|published|provided|redistribut(e|ed)|used) (it )?under( the terms of| a| an)?( the)? "),
    (0.6, ""),
)

#: Every rule's match holds one of these, in any case; other texts skip the rules.
GATE = ("licen", "gpl", "wtfpl", "openrail", "creative", "public", "apache", "bsd", "cc0", "redistribution", "hereby", "liable")
GATE_PAIRS = (("cc", "by"), ("same", "terms"))  # with anything between that parts words

DETECTIONS = "array<struct<first:bigint,minus_last:bigint,priority:int,label:string,score:double>>"

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[str, int, float, str, str]]:
    """Label, priority (0 first), score, keyword and pattern of every rule, in order."""
    rules = [(label, 0, 1.0, phrase, phrase) for label, phrase in BASE_PHRASES.items()]
    rules += [("mit", 1, 1.0, "spdx", "spdx license identifier mit( 0)?")]
    names = [[x.strip() for x in line.split("|", 2)] for line in LICENSES.strip().splitlines()]
    for priority, (score, before) in enumerate(FORMS, 1):
        rules += [(label, priority, score, keyword, f"{before}({name})") for label, keyword, name in names]
    for line in SENTENCES.strip().splitlines():
        label, priority, keyword, words = (x.strip() for x in line.split("|", 3))
        rules.append((label, int(priority), 0.95, keyword, words))
    return rules


def _over_numbered_words(pattern: str) -> str:
    """The pattern for text in which each word is followed by # and its position."""
    numbered = pattern.replace(" ?", r"(#\d+ )?").replace(" ", r"#\d+ ").replace(r"(#\d+#\d+ )?", r"(#\d+ )?")
    return " " + numbered.replace("~", rf"(#\d+ [^# ]+){{0,{OTHERS}}}?") + r"#\d+"


def _rule_table() -> Column:
    return F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(score).alias("score"),
                 F.lit(f" {keyword} ").alias("keyword"), F.lit(_over_numbered_words(pattern)).alias("pattern"))
        for label, priority, score, keyword, pattern in signature_rules()
    ])


def _may_name_one(lower: Column) -> Column:
    named = F.lit(False)
    for first, second in GATE_PAIRS:
        named = F.contains(lower, F.lit(first)) & F.rlike(lower, F.lit(f"{first}[^0-9a-z]+{second}")) | named
    for part in GATE:
        named = F.contains(lower, F.lit(part)) | named
    return named


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _found(plain: Column) -> Column:
    """Every detection in a text of single-spaced words, by its first word."""
    active = F.filter(_rule_table(), lambda r: F.contains(plain, r["keyword"]))
    words = F.filter(F.split(plain, " "), lambda w: w != "")
    numbered = F.concat(F.lit(" "), F.array_join(F.transform(words, lambda w, i: F.concat(w, F.lit("#"), i)), " "))
    return F.when(F.size(active) > 0, _once(numbered, lambda text: _matches(text, active))).otherwise(
        F.array().cast(DETECTIONS))


def _matches(numbered: Column, rules: Column) -> Column:
    places = F.transform(rules, lambda r: F.transform(
        F.regexp_extract_all(numbered, r["pattern"], F.lit(0)),
        lambda m: F.struct(
            F.regexp_extract(m, r"#(\d+)", 1).cast("long").alias("first"),
            (-F.substring_index(m, "#", -1).cast("long")).alias("minus_last"),
            r["priority"].alias("priority"), r["label"].alias("label"), r["score"].alias("score"))))
    return F.array_sort(F.flatten(places))


def _standing(found: Column) -> Column:
    """Labels and best score of the detections that no other one suppresses.

    Detections come by first word, the longest first, so one that holds the
    current one has been seen: only the furthest last word of each priority
    has to be remembered.
    """
    ranks = range(len(FORMS) + 1)
    start = F.struct(
        F.array_repeat(F.lit(-1).cast("long"), len(FORMS) + 1).alias("reach"),
        F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(state: Column, d: Column) -> Column:
        last = -d["minus_last"]
        held = F.exists(F.slice(state["reach"], 1, d["priority"] + 1), lambda reach: reach >= last)
        reach = F.array(*[F.when(d["priority"] == i, F.greatest(state["reach"][i], last)).otherwise(state["reach"][i])
                          for i in ranks])
        return F.struct(
            reach.alias("reach"),
            F.when(held, state["labels"]).otherwise(F.array_union(state["labels"], F.array(d["label"]))).alias("labels"),
            F.when(held, state["score"]).otherwise(F.greatest(state["score"], d["score"])).alias("score"))

    return F.aggregate(found, start, step)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``detections``, ``license_labels`` and ``license_score`` to every row.

    ``detections`` lists every place a rule matched, by position, with its
    label, priority, score, first word and (negated) last word; the labels and
    the score come from those that are not suppressed. A null or empty text, or
    one without words, has 0 words, no detections and score 0. Repeated rows
    each get their own result; columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = F.concat(F.lit(" "), F.translate(F.regexp_replace(whole, _BETWEEN, " "), _UPPER, _LOWER), F.lit(" "))
    found = F.when(_may_name_one(F.lower(whole)), _once(plain, _found)).otherwise(F.array().cast(DETECTIONS))
    standing = unused("_standing", docs.columns)
    return (
        docs.withColumn("detections", found)
        .withColumn(standing, _standing(F.col("detections")))
        .withColumns({
            "n_words": F.regexp_count(whole, F.lit(_WORD)).cast("long"),
            "license_labels": F.array_sort(F.col(standing)["labels"]),
            "license_score": F.col(standing)["score"],
        })
        .drop(standing)
    )
