"""Exact and near deduplication against brute force on small rows."""

from __future__ import annotations

import hashlib
import re

import duckdb
import numpy as np
import xxhash
from rows import ODD_TEXTS, documents, prose

from pharmaspend.llm.components import connected_components
from pharmaspend.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from pharmaspend.llm.simhash import near_duplicates, near_links


def _components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_exact_duplicates_match_grouping_by_text(spark):
    texts = ODD_TEXTS + [prose(1, 30)] * 40 + [prose(2, 30), prose(2, 30).replace(" ", "\n "), "a", "A", " a"]
    docs = documents(spark, texts)
    got = {r["row"]["doc_id"]: r for r in exact_duplicates(docs).collect()}
    content = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(content):
        same = [j for j, other in enumerate(content) if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (same[0], len(same), i == same[0])
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    table = duckdb.connect()
    table.register("documents", docs.toPandas())
    want = {row[0]: row[1:] for row in table.execute(EXACT_DUPLICATES_SQL).fetchall()}
    assert want == {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in got.items()}


def test_one_of_the_rows_repeated_under_an_identifier_stays(spark):
    rows = [(7, "same"), (7, "same"), (None, "same"), (None, "only"), (None, "only")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = exact_duplicates(docs, carry=("text",)).where("kept").select("row.*").collect()
    assert sorted(map(tuple, got), key=str) == [(7, "same"), (None, "only")]
    assert exact_duplicates(docs.limit(0)).count() == 0


def _reference_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(seed, 300) for seed in range(12)]
    edited = [text.replace(text.split()[k], "changed", 1) for text in base for k in (3, 50, 120)]
    texts = ODD_TEXTS + base + edited + base[:3]
    prints = [_reference_fingerprint(text) for text in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = _components(len(texts), links)
    got = {r["id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 10
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_links_connect_every_pair_within_the_distance(spark):
    draw = np.random.default_rng(3)
    prints = []
    for centre in draw.integers(-2**63, 2**63, 60):
        for _ in range(8):
            bits = int(centre)
            for bit in draw.choice(64, draw.integers(0, 4), replace=False):
                bits ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
            prints.append(bits)
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    place = {p: i for i, p in enumerate(prints)}
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    found = [(place[r["left"]], place[r["right"]]) for r in near_links(frame).collect()]
    assert _components(len(prints), found) == _components(len(prints), near)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
