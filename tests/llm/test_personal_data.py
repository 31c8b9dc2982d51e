"""Personal data against Python's regular expressions. All addresses, numbers and names are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, prose

from pharmaspend.llm.personal_data import personal_data, running_sums, sanitised
from pharmaspend.llm.queries import document_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _base(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, form in FORMS.items()
            for m in re.finditer(form, text or "") if _holds(kind, m[0])]


def _texts() -> list[str | None]:
    draw = random.Random(4)
    pieces = ["a.b@c.de", "x@y", "@@", "u@v.w_z@k.l", "é@x.org", "1.2.3.4", "255.255.255.256", "0001.02.3.255.9.8.7.6", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+49 (170) 123-4567", "+1 2", "+1 (017) 555-7713 22", "12345678901234567890123", "日本", "🙂", "word.", "-", " ", "\n", "+"]
    mixed = ["".join(draw.choice(pieces) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(1, 40))) for _ in range(150)]
    long_ones = ["7" * 60_000, "a." * 30_000 + "@b" + ".c" * 20_000, "x@y.z " * 3000, "1 " * 20_000, "+" + "(" * 20_000]
    return ODD_TEXTS + mixed + long_ones


def test_spans_match_python(spark, tmp_path):
    texts = _texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row["doc_id"]: row for row in document_personal_data(spark, str(tmp_path)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        want = _base(text)
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest(), text[:80]
        assert rows[i]["spans"].split(",")[:len(want)] == (want or [""])[:len(want)]
        assert [rows[i][f"n_{kind}"] for kind in FORMS] == [sum(span.startswith(kind) for span in want) for kind in FORMS]


def test_words_that_stand_only_beside_an_address_go(spark):
    texts = [prose(i, 60) for i in range(60)]
    for i in range(0, 12, 2):
        texts[i] += f" and Quillfeather, of plant {prose(i, 3)} wrote jo.q@mail.example the river"
    texts += ["ask once: Onetimer a@b.example", None, ""]
    docs = documents(spark, texts)
    found = {row["id"]: row["terms"] for row in personal_data(docs).collect()}
    for i, text in enumerate(texts):
        words = [(span["kind"], text[span["start"]:span["end"]]) for span in found[i]]
        assert [word for kind, word in words if kind == "remove"] == (["Quillfeather,", "wrote"] if i < 12 and i % 2 == 0 else [])
    clean = {row["doc_id"]: row["text"] for row in sanitised(docs).collect()}
    assert "jo.q" not in clean[0] and "Quillfeather" not in clean[0] and clean[0].endswith("[EMAIL] the river")
    assert clean[1] == texts[1] and clean[60] == "ask once: Onetimer [EMAIL]" and clean[61] is None and clean[62] == ""


def test_words_far_from_an_address_are_judged_too(spark):
    texts = [prose(i, 300) for i in range(40)]
    for i in range(4):
        texts[i] = f"Farquillon {texts[i]} far.q@mail.example {texts[i]} Tailward"
    found = {row["id"]: row["terms"] for row in personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [text[span["start"]:span["end"]] for span in found[i] if span["kind"] == "remove"] == (["Farquillon", "Tailward"] if i < 4 else [])


def test_an_address_repeated_in_one_text_counts_each_time(spark):
    texts = [prose(i, 300) for i in range(40)] + ["Repeatwood 10.20.30.40 " * 4, "Onceonly Onceonly Onceonly once@mail.example"]
    found = {row["id"]: row["terms"] for row in personal_data(documents(spark, texts)).collect()}
    assert [texts[40][span["start"]:span["end"]] for span in found[40]] == ["Repeatwood"] * 4 and found[41] == []


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a@b.example x"), (None, "a@b.example x"), (3, "a@b.example"), (3, "none")], "doc_id bigint, text string")
    assert sorted((row["id"] or 0, len(row["base"])) for row in personal_data(docs).collect()) == [(0, 1), (0, 1), (3, 0), (3, 1)]
    assert sanitised(docs).count() == 4
    assert personal_data(docs.limit(0)).count() == 0


def test_running_sums_of_long_arrays(spark):
    for n in (1, 255, 256, 257, 5000):
        sums = spark.range(1).select(running_sums(F.sequence(F.lit(1), F.lit(n)).cast("array<bigint>"))).first()[0]
        assert sums == [i * (i + 1) // 2 for i in range(1, n + 1)]
