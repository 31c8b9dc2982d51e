"""Licence detection with ordered signature rules.

A text becomes its lower-case words. The keywords of a rule are all words that its
pattern can start with; only where a keyword stands are that keyword's patterns
tried, on the few words that follow. Of the patterns that match at one place the longest
wins, then the one with the highest priority; a match that lies inside an earlier
one is suppressed.

Everything is one expression over a row: nothing is shuffled, and a text's rows
never leave their task.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.text import lower_ascii, whole_text

# ASCII characters other than digits and letters separate words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The longest stretch of words that a rule looks at.
REACH = 24


@dataclass(frozen=True)
class LicenseRule:
    """A pattern over space-joined words."""

    pattern: str
    label: str
    priority: int
    base: bool = False


# Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence names as their words are written, with an identifier each.
NAMES = {
    "gpl-1.0": r"gnu general public licen[cs]e v(?:ersion )?1(?: 0)?",
    "gpl-2.0": r"gnu general public licen[cs]e v(?:ersion )?2(?: 0)?",
    "gpl-3.0": r"gnu general public licen[cs]e v(?:ersion )?3(?: 0)?",
    "gpl-2.0-short": r"gpl ?v?2(?: 0)?(?: only| or later)?",
    "gpl-3.0-short": r"gpl ?v?3(?: 0)?(?: only| or later)?",
    "lgpl-2.1": r"gnu lesser general public licen[cs]e v(?:ersion )?2 1",
    "lgpl-3.0": r"gnu lesser general public licen[cs]e v(?:ersion )?3(?: 0)?",
    "lgpl": r"gnu (?:lesser|library) general public licen[cs]e",
    "agpl-3.0": r"gnu affero general public licen[cs]e(?: v(?:ersion )?3(?: 0)?)?",
    "gfdl-1.3": r"gnu free documentation licen[cs]e(?: v(?:ersion )?1 [123])?",
    "apache-1.1": r"apache (?:software )?licen[cs]e v(?:ersion )?1 1",
    "apache-2.0": r"apache (?:software )?licen[cs]e v(?:ersion )?2(?: 0)?",
    "apache-2.0-short": r"apache 2 0",
    "mit": r"mit (?:x11 )?licen[cs]e",
    "mit-0": r"mit no attribution(?: licen[cs]e)?",
    "bsd-2-clause": r"bsd 2 clause(?: licen[cs]e)?",
    "bsd-3-clause": r"bsd 3 clause(?: licen[cs]e)?",
    "bsd-4-clause": r"bsd 4 clause(?: licen[cs]e)?",
    "bsd": r"bsd (?:style )?licen[cs]e",
    "bsd-new": r"new bsd licen[cs]e",
    "bsd-modified": r"modified bsd licen[cs]e",
    "bsd-simplified": r"simplified bsd licen[cs]e",
    "mpl-1.1": r"mozilla public licen[cs]e v(?:ersion )?1 1",
    "mpl-2.0": r"mozilla public licen[cs]e(?: v(?:ersion )?2(?: 0)?)?",
    "epl-1.0": r"eclipse public licen[cs]e v(?:ersion )?1(?: 0)?",
    "epl-2.0": r"eclipse public licen[cs]e(?: v(?:ersion )?2(?: 0)?)?",
    "eupl-1.2": r"european union public licen[cs]e(?: v(?:ersion )?1 [12])?",
    "cddl-1.0": r"common development and distribution licen[cs]e",
    "cpl-1.0": r"common public licen[cs]e",
    "isc": r"isc licen[cs]e",
    "zlib": r"zlib licen[cs]e",
    "libpng": r"libpng licen[cs]e",
    "boost-1.0": r"boost software licen[cs]e(?: v(?:ersion )?1(?: 0)?)?",
    "artistic-2.0": r"artistic licen[cs]e(?: v(?:ersion )?2(?: 0)?)?",
    "python-2.0": r"python software foundation licen[cs]e",
    "php-3.01": r"php licen[cs]e",
    "ruby": r"ruby licen[cs]e",
    "openssl": r"openssl licen[cs]e",
    "ofl-1.1": r"sil open font licen[cs]e(?: v(?:ersion )?1 1)?",
    "postgresql": r"postgresql licen[cs]e",
    "ms-pl": r"microsoft public licen[cs]e",
    "ms-rl": r"microsoft reciprocal licen[cs]e",
    "osl-3.0": r"open software licen[cs]e(?: v(?:ersion )?3(?: 0)?)?",
    "afl-3.0": r"academic free licen[cs]e(?: v(?:ersion )?3(?: 0)?)?",
    "unlicense": r"unlicense",
    "wtfpl": r"wtfpl",
    "odbl-1.0": r"open database licen[cs]e",
    "odc-by-1.0": r"open data commons attribution licen[cs]e",
    "ogl-uk-3.0": r"open government licen[cs]e(?: v(?:ersion )?[123](?: 0)?)?",
    "cc0-1.0": r"cc0(?: 1 0)?",
    "cc-by": r"cc by(?: [1234] [05])?",
    "cc-by-sa": r"cc by sa(?: [1234] [05])?",
    "cc-by-nd": r"cc by nd(?: [1234] [05])?",
    "cc-by-nc": r"cc by nc(?: [1234] [05])?",
    "cc-by-nc-sa": r"cc by nc sa(?: [1234] [05])?",
    "cc-by-nc-nd": r"cc by nc nd(?: [1234] [05])?",
    "cc-by-long": r"creative commons attribution(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?",
    "cc-by-sa-long": r"creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?",
    "cc-by-nc-long": r"creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?",
    "cc-by-nd-long": r"creative commons attribution no ?derivatives(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?",
}

# Sentences that grant a licence, name it in a tag, or link to it; {} stands for a name.
GRANTS = (
    (r"licen[cs]ed under (?:the )?(?:terms of the )?{}", 3),
    (r"released under (?:the )?(?:terms of the )?{}", 3),
    (r"distributed under (?:the )?(?:terms of the )?{}", 3),
    (r"available under (?:the )?(?:terms of the )?{}", 3),
    (r"spdx licen[cs]e identifier {}", 4),
)

# Wordings of licences that don't name themselves, and marks of closed works.
WORDINGS = (
    (r"permission is hereby granted free of charge to any person obtaining a copy", "mit", 2),
    (r"permission to use copy modify and or distribute this software for any purpose", "isc", 2),
    (r"redistribution and use in source and binary forms with or without modification", "bsd", 2),
    (r"this is free and unencumbered software released into the public domain", "unlicense", 2),
    (r"this program is free software you can redistribute it", "gpl", 2),
    (r"public domain", "public-domain", 1),
    (r"all rights reserved", "all-rights-reserved", 1),
    (r"proprietary and confidential", "proprietary", 1),
)


def _label(name: str) -> str:
    return name.removesuffix("-short").removesuffix("-long")


def first_words(pattern: str) -> set[str]:
    """Every word that a match of the pattern can start with.

    Up to its first blank a pattern may hold plain characters, sets like ``[cs]``,
    groups like ``(?:a|b)``, and ``?`` after any of them.
    """
    def extended(texts: set[str], at: int) -> tuple[set[str], int]:
        begun, found = texts, set()
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, texts, at = found | texts, begun, at + 1
                continue
            if pattern.startswith("(?:", at):
                more, at = extended(texts, at + 3)
            else:
                end = pattern.index("]", at) if pattern[at] == "[" else at
                chars = pattern[at:end + 1].strip("[]")
                if not chars.replace(" ", "a").isalnum() and any(" " not in text for text in texts):
                    raise ValueError(f"can't tell the first words of {pattern!r}")
                more, at = {text if " " in text else text + char for text in texts for char in chars}, end
            at += 1
            if pattern[at:at + 1] == "?":
                more, at = more | texts, at + 1
            texts = more
        return found | texts, at

    return {text.partition(" ")[0] for text in extended({""}, 0)[0]}


def license_rules() -> list[LicenseRule]:
    """All rules: base phrases, names, every grant of every name, and wordings."""
    rules = [LicenseRule(phrase, label, 0, True) for phrase, label in BASE_PHRASES.items()]
    for name, pattern in NAMES.items():
        rules.append(LicenseRule(pattern, _label(name), 1))
        rules += [LicenseRule(grant.format(pattern), _label(name), priority) for grant, priority in GRANTS]
    return rules + [LicenseRule(pattern, label, priority) for pattern, label, priority in WORDINGS]


def _hits(words: Column, rules: list[LicenseRule]) -> Column:
    """Every match as ``start``, ``length`` in words, ``priority``, ``label`` and ``base``, by place."""
    by_keyword: dict[str, list[dict]] = {}
    for rule in rules:
        for keyword in first_words(rule.pattern):
            by_keyword.setdefault(keyword, []).append(
                {"pattern": f"^(?:{rule.pattern})(?= |$)", "label": rule.label, "priority": rule.priority, "base": rule.base})
    table = F.from_json(F.lit(json.dumps(by_keyword)),
                        "map<string, array<struct<pattern: string, label: string, priority: int, base: boolean>>>")
    places = F.filter(F.transform(words, lambda word, i: F.struct(i.alias("at"), word.alias("word"))),
                      lambda place: place["word"].isin(*by_keyword))

    def tried(place: Column) -> Column:
        following = F.array_join(F.slice(words, place["at"] + 1, REACH), " ")
        found = F.transform(F.element_at(table, place["word"]), lambda rule: F.struct(
            place["at"].alias("start"),
            F.size(F.split(F.regexp_substr(following, rule["pattern"]), " ")).alias("length"),
            rule["priority"].alias("priority"), rule["label"].alias("label"), rule["base"].alias("base"),
            F.rlike(following, rule["pattern"]).alias("found")))
        return F.filter(found, lambda hit: hit["found"])

    return F.flatten(F.transform(places, tried))


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: list[LicenseRule] | None = None) -> DataFrame:
    """``id``, ``n_words``, ``base`` and ``matches`` of every row.

    ``base`` lists each place of each base phrase as ``start`` (in words, from 0)
    and ``label``. ``matches`` lists what is left of the ordered rules after
    suppression, as ``start``, ``length``, ``priority`` and ``label``. Null texts
    count as empty and have no words.
    """
    lowered = lower_ascii(whole_text(text_col))
    words = F.filter(F.split("lowered", BREAKS), lambda word: word != "")
    hits = _hits(F.col("words"), rules or license_rules())
    rows = (docs.select(F.col(id_col).alias("id"), lowered.alias("lowered"))
            .select("id", words.alias("words"))
            .select("id", F.size("words").cast("bigint").alias("n_words"), hits.alias("hits")))
    base = F.transform(F.filter("hits", lambda hit: hit["base"]), lambda hit: F.struct(
        hit["start"].cast("bigint").alias("start"), hit["label"].alias("label")))
    ranked = F.array_sort(F.transform(F.filter("hits", lambda hit: ~hit["base"]), lambda hit: F.struct(
        hit["start"].alias("start"), (-hit["length"]).alias("shorter"), (-hit["priority"]).alias("lower"),
        hit["label"].alias("label"))))
    # A match is at most REACH words long, so one that contains another starts at most as many places before it.
    firsts = F.filter("ranked", lambda hit, i: (i == 0) | (hit["start"] != F.get("ranked", i - 1)["start"]))
    outer = F.filter("firsts", lambda hit, i: ~F.exists(
        F.slice("firsts", F.greatest(i - REACH + 1, F.lit(1)), F.least(i, F.lit(REACH))),
        lambda other: other["start"] - other["shorter"] >= hit["start"] - hit["shorter"]))
    return (rows.select("id", "n_words", base.alias("base"), ranked.alias("ranked"))
            .select("id", "n_words", "base", firsts.alias("firsts"))
            .select("id", "n_words", "base", F.transform(outer, lambda hit: F.struct(
                hit["start"].cast("bigint").alias("start"), (-hit["shorter"]).alias("length"),
                (-hit["lower"]).alias("priority"), hit["label"].alias("label"))).alias("matches")))
