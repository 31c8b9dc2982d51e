"""Licences, source mix, URL filter, embeddings and the pipeline on small rows."""

from __future__ import annotations

import math
import pickle
import re

import numpy as np
from rows import ODD_TEXTS, documents, prose

from pharmaspend.llm.embedding_links import _pair_links, embedding_links
from pharmaspend.llm.hnsw import NavigableGraph
from pharmaspend.llm.licenses import BASE_PHRASES, license_matches, license_rules
from pharmaspend.llm.source_mix import apportioned, mixed_documents, source_mix, source_targets
from pharmaspend.llm.url_filter import UrlRule, url_verdicts


def test_base_phrases_match_a_word_search(spark):
    texts = ODD_TEXTS + [
        "Apache License Apache License", "GNU\nGeneral-Public (license)", "mitt license summit license", "cc cc by by cc by",
        prose(1, 200) + " MIT License. " + prose(2, 10), "the apache license, version 2.0 is not the mit license"]
    got = {r["id"]: r for r in license_matches(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        low = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        want = sorted((at, label) for phrase, label in BASE_PHRASES.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        assert got[i]["n_words"] == len(words)
        assert sorted((hit["start"], hit["label"]) for hit in got[i]["base"]) == want


def test_longer_and_more_explicit_matches_suppress_those_inside(spark):
    texts = ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: CC-BY-SA 4.0", "All rights reserved"]
    got = [[(m["start"], m["label"]) for m in r["matches"]] for r in license_matches(documents(spark, texts)).orderBy("id").collect()]
    assert got == [[(0, "apache-2.0")], [(0, "cc-by-sa")], [(0, "all-rights-reserved")]]


def _example(pattern, full):
    """The longest or the shortest text of a pattern."""
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\??)", lambda m: m[1] if full or not m[2] else "", pattern)
    return re.sub(r"(.)\?", r"\1" if full else "", re.sub(r"\[(.).*?\]", r"\1", pattern))


def test_every_rule_finds_its_own_wording(spark):
    texts = [_example(rule.pattern, full) for rule in license_rules() if not rule.base for full in (True, False)]
    texts += ["BSD-3-Clause", "Apache 2.0", "WTFPL", "GPLv2", "(GPLv3)"]
    got = {r["id"]: [(m["start"], m["length"], m["label"]) for m in r["matches"]]
           for r in license_matches(documents(spark, texts)).collect()}
    short = len(texts) - 5
    assert [text for i, text in enumerate(texts[:short]) if [m[:2] for m in got[i]] != [(0, len(text.split()))]] == []
    assert [got[i][0][2] for i in range(short, len(texts))] == ["bsd-3-clause", "apache-2.0", "wtfpl", "gpl-2.0", "gpl-3.0"]


def _targets(sizes):
    weights = {name: 1 + i % 3 for i, name in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped, total = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        share = (total - sum(capped.values())) / max(1, sum(rest.values()))
        over = {s: 3 * sizes[s] for s, w in rest.items() if share * w > 3 * sizes[s]}
        if not over:
            return capped | {s: share * w for s, w in rest.items()}
        capped |= over


def test_mix_reaches_its_targets(spark):
    sources = ["big"] * 150 + ["small"] * 5 + ["b"] * 60 + [None] * 30 + ["Z"] * 40
    texts = [prose(i, 20 + 7 * i % 90) for i in range(len(sources) - 2)] + [None, ""]
    docs = documents(spark, texts, sources)
    rows = source_mix(docs, shard_words=3000).collect()
    sizes = {s: sum(len((t or "").split()) for t, own in zip(texts, sources, strict=True) if own == s) for s in set(sources)}
    want = _targets(sizes)
    assert len(rows) == len(texts)
    for source, target in want.items():
        own = [r for r in rows if sources[r["id"]] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert all(math.isclose(r["target"], target, rel_tol=1e-9) for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 33
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(rows) == sorted(source_mix(docs, shard_words=3000).collect())
    assert source_mix(docs.limit(0)).count() == 0
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len((r["text"] or "").split()) for r in mixed.collect()) - sum(sizes.values())) < 0.05 * sum(sizes.values())


def test_blocks_go_to_the_highest_quotients(spark):
    draw = np.random.default_rng(5)
    for block in (1, 50, 4000):
        sizes = [(f"s{i:02}", int(n)) for i, n in enumerate(draw.integers(0, 5000, 14))]
        got = {r["source"]: (r["target"], r["blocks"]) for r in apportioned(
            source_targets(spark.createDataFrame(sizes, "source string, source_size bigint")), block).collect()}
        won = dict.fromkeys(got, 0)
        for _ in range(round(sum(target for target, _ in got.values()) / block)):
            won[max(sorted(won), key=lambda s: got[s][0] / (2 * won[s] + 1))] += 1
        assert won == {s: blocks for s, (_, blocks) in got.items()}


def test_rules_come_before_the_learned_verdict(spark):
    urls = [None, "", "no-scheme.org/x", "http://A.Org/x?q", "https://www.example.org/es/1#f", "https://example.org/en/12",
            "https://notexample.org/es/1", "ftp://x.com/de/", "https://casino-bonus-play.example/", "https://school-library.example/a",
            "http://h?q://z/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "com/de/")]
    got = [tuple(r)[1:5] for r in url_verdicts(pages, rules).orderBy("id").collect()]
    assert [row[:3] for row in got] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.org", "/x", "org/"), ("www.example.org", "/es/1", "example.org/es/"),
        ("example.org", "/en/12", "org/"), ("notexample.org", "/es/1", "org/"), ("x.com", "/de/", "com/de/"),
        ("casino-bonus-play.example", "/", None), ("school-library.example", "/a", None), ("h", "", None)]
    assert [row[3] for row in got[3:10]] == ["allow", "block", "allow", "allow", "block", "block", "allow"]


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 16))
    vectors = [(centres[i % 60] + 0.04 * draw.normal(size=16)).tolist() for i in range(400)]
    labels = [i % 60 % 4 for i in range(400)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, lab) for i, (v, lab) in enumerate(zip(vectors + odd + vectors[:2], labels + [1] * len(odd) + [None, labels[1]], strict=True))]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    unit = [np.array(v) / np.linalg.norm(v) if i < 400 or i == len(rows) - 1 else None for i, v, _ in rows]
    linked = {i: {j for j in range(len(rows)) if j != i and unit[i] is not None and unit[j] is not None
                  and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98} for i in range(len(rows))}
    root = list(range(len(rows)))
    for _ in range(20):
        root = [min([root[i], *(root[j] for j in linked[i])]) for i in range(len(rows))]
    for shard_rows in (20_000, 40):
        got = {r["id"]: r for r in embedding_links(frame, shard_rows=shard_rows).collect()}
        found = sum(r["n_links"] for r in got.values())
        assert 0.98 * sum(map(len, linked.values())) <= found <= sum(map(len, linked.values()))
        assert [got[i]["component_id"] for i in range(len(rows))] == root
    assert embedding_links(frame.limit(0)).count() == 0


class _Shortsighted(NavigableGraph):
    """A graph whose searches find the query itself and nothing else."""

    def within(self, query, least, width):
        return np.flatnonzero(self.vectors @ query >= 1 - 1e-6)


def test_rare_links_are_found_where_the_graph_misses_them():
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 16))
    vectors[1:5:2] = vectors[0:4:2] + 0.02 * draw.normal(size=(2, 16))
    vectors[301] = vectors[101] + 0.02 * draw.normal(size=16)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pack = lambda ids: pickle.dumps((ids, np.ones_like(ids), unit[ids], _Shortsighted(unit[ids])))
    ids = np.arange(400)
    counts, tree = _pair_links(pack(ids), None, 0.98, 0.98)
    assert sorted(counts) == [(i, 1) for i in (0, 1, 2, 3, 101, 301)]
    assert sorted(map(sorted, tree)) == [[0, 1], [2, 3], [101, 301]]
    counts, tree = _pair_links(pack(ids[:200]), pack(ids[200:]), 0.98, 0.98)
    assert (sorted(counts), tree) == ([(101, 1), (301, 1)], [(101, 301)])


def test_all_copies_of_a_vector_are_linked(spark):
    draw = np.random.default_rng(0)
    common, near = draw.normal(size=16), 0.01 * draw.normal(size=16)
    vectors = [common] * 600 + [common + near] * 3 + list(draw.normal(size=(300, 16)))
    place = draw.permutation(len(vectors)).tolist()
    frame = spark.createDataFrame([(i, v.tolist(), "a") for i, v in zip(place, vectors, strict=True)]
                                  + [(place[0], [1.0] * 16, "b"), (2000, [1.0] * 16, "b")],
                                  "vec_id bigint, embedding array<double>, label string")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embedding_links(frame).collect()}
    first = min(place[:603])
    assert {got[i] for i in place[1:603]} == {(602, first)}
    assert (got[place[0]], got[2000]) == ((603, first), (1, first))
    assert all(got[i] == (0, i) for i in place[603:])
