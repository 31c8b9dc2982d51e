"""Personal data in texts: addresses and numbers by their form, and the words that give them away.

Email and network addresses, payment cards and phone numbers are found by pattern.
Removing them isn't always enough: a word that hardly ever stands in any text without one
address still tells whose text it is. So every word of a text with such an entity is judged
by how much of the entity's information it gives away (Sánchez and Batet, 2016). With
probabilities from all documents, that share is the pointwise mutual information of word
and entity over the information of the entity: 1 if the word never stands elsewhere,
about 0 if it says nothing. Words above one threshold are removed, and above a lower one
replaced by something more general, their initial.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.text import BLANKS, WORDS, checkpointed, lower_ascii, whole_text
from pharmaspend.session import stored

# The forms of each kind. A run of characters that fails at its start is not tried again
# further on, and repetitions never give back what they took, so long texts take linear time.
LOCAL = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Four numbers of at most 255.
ADDRESS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
TERM = r"^\p{L}[\p{L}'’-]*$"
CHUNK = 256
SPAN = "array<struct<kind: string, start: bigint, end: bigint>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def running_sums(steps: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of a non-empty array, in chunks so that long arrays stay cheap."""
    def summed(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array().cast("array<bigint>"), lambda sums, step: F.array_append(
            sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + step))

    last = lambda sums: F.element_at(sums, -1)
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / CHUNK).cast("int")),
                         lambda i: summed(F.slice(steps, i * CHUNK + 1, F.lit(CHUNK))))
    return _let(chunks, lambda parts: F.flatten(F.zip_with(
        parts, summed(F.transform(parts, last)), lambda part, end: F.transform(part, lambda at: end - last(part) + at))))


def located(text: Column, pattern: str) -> Column:
    """All matches from left to right: ``start``, ``end`` and the ``match``. Positions count code points from 0."""
    def placed(matches: Column, gaps: Column) -> Column:
        steps = F.transform(F.slice(gaps, 1, F.size(matches)), lambda gap, i: (
            F.length(gap) + F.when(i > 0, F.length(F.get(matches, i - 1))).otherwise(0)).cast("bigint"))
        return _let(running_sums(steps), lambda starts: F.transform(matches, lambda match, i: F.struct(
            starts[i].alias("start"), (starts[i] + F.length(match)).alias("end"), match.alias("match"))))

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda matches: F.when(
        F.size(matches) > 0, _let(F.split(text, pattern, -1), lambda gaps: placed(matches, gaps))).otherwise(
        F.array().cast("array<struct<start: bigint, end: bigint, match: string>>")))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def _entities(text: Column) -> Column:
    """Matches of every kind that hold as such, with their ``kind``; kinds in order, then by position."""
    digits = lambda match: F.regexp_replace(match, "[^0-9]", "")
    tests = {
        "email": lambda match: F.lit(True),
        "ip": lambda match: match.rlike(ADDRESS),
        "card": lambda match: F.length(digits(match)).between(13, 19) & passes_luhn(digits(match)),
        "phone": lambda match: F.length(digits(match)).between(9, 15),
    }
    mark = {"email": text.contains("@"), "phone": text.contains("+")}
    found = []
    for kind, form in FORMS.items():
        spans = F.filter(located(text, form), lambda span: tests[kind](span["match"]))
        named = F.transform(spans, lambda span: F.struct(
            F.lit(kind).alias("kind"), *(span[c].alias(c) for c in ("start", "end", "match"))))
        found.append(F.when(mark[kind], named).otherwise(F.slice(named, 1, 0)) if kind in mark else named)
    return F.concat(*found)


def _term(word: Column) -> Column:
    """A word without the marks around it."""
    return F.regexp_replace(word, r"^\p{P}+|\p{P}+$", "")


def revealing_terms(found: DataFrame, docs: DataFrame, text_col: str, generalise_from: float, least_together: int) -> DataFrame:
    """``row, start, end, disclosure`` for the words of a text that give away an entity in it.

    ``found`` has the ``row``, ``text`` and ``entities`` of every text with any. Word and
    entity stand together as often as the rarer of the two occurs in a text.
    """
    words = (docs.select(F.explode(F.split(lower_ascii(whole_text(text_col)), BLANKS)).alias("word")).where("word <> ''")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    counts = checkpointed(words.groupBy(_term(F.col("word")).alias("term")).agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    held = (found.select("row", F.regexp_count("text", F.lit(WORDS)).alias("size"), F.explode("entities").alias("entity"))
            .groupBy("row", "size", "entity").agg(F.count(F.lit(1)).alias("times")))
    # ``share`` is the entity's of all words; ``room`` are the words of all texts with it.
    known = (held.groupBy("entity").agg((F.sum("times") / F.lit(float(max(total, 1)))).alias("share"), F.sum("size").alias("room"),
                                        F.sum("times").alias("all_times"))
             .where((F.col("all_times") >= least_together) & (F.col("share") < 1)))
    held = stored(held.join(known, "entity").select("row", "entity", "times", "share", "room"))
    terms = (found.join(held.select("row").distinct(), "row", "left_semi")
             .select("row", F.explode(located(F.col("text"), WORDS)).alias("word"))
             .select("row", _term(lower_ascii(F.col("word.match"))).alias("term"), "word.start", "word.end").where(F.col("term").rlike(TERM))
             .groupBy("row", "term").agg(F.collect_list(F.struct("start", "end")).alias("places")))
    # A word this frequent can't reach the threshold, even if it stood in every place of the entity's texts.
    together = stored(terms.join(counts, "term").join(held, "row")
                      .where(F.col("n") <= 1.001 * F.col("room") / F.pow("share", F.lit(1 - generalise_from)))
                      .select("row", "term", "entity", "times", "places", "n", "share"))
    revealing = (together.groupBy("term", "entity", "n", "share")
                 .agg(F.sum(F.least("times", F.size("places"))).alias("together"), F.sum(F.size("places")).alias("both"))
                 .where(F.col("together") >= least_together)
                 .select("term", "entity", (1 - F.log2(F.col("both") / F.col("n")) / F.log2("share")).alias("disclosure"))
                 .where(F.col("disclosure") >= generalise_from))
    return (together.join(revealing, ["term", "entity"]).groupBy("row", "term")
            .agg(F.max("disclosure").alias("disclosure"), F.first("places").alias("places"))
            .select("row", "disclosure", F.inline("places")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", remove_from: float = 0.95,
                  generalise_from: float = 0.85, least_together: int = 3) -> DataFrame:
    """``id, text_hash, base, terms`` for every row of ``docs``; the last two are arrays of ``kind, start, end``.

    ``base`` lists what patterns find, ``terms`` the words anywhere in the text that give
    away an entity in it: ``remove`` from a disclosure of ``remove_from``, ``generalise``
    from ``generalise_from``. A word that stands together with an entity fewer than
    ``least_together`` times proves nothing and stays. Null and empty texts have no spans. Rows that
    repeat an identifier and text get the same spans.
    """
    text = whole_text(text_col)
    # Only texts with entities are kept for their words.
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"), _entities(text).alias("found"))
                   .select("row", "id", F.xxhash64("text").alias("text_hash"), "found", F.when(F.size("found") > 0, F.col("text")).alias("text")))
    name = lambda span: F.concat_ws(":", span["kind"], F.when(span["kind"] == "email", F.lower(span["match"])).otherwise(
        F.regexp_replace(span["match"], "[^0-9.]", "")))
    holders = found.where("text is not null").select("row", "text", F.transform("found", name).alias("entities"))
    spans = (revealing_terms(holders, docs, text_col, generalise_from, least_together)
             .withColumn("kind", F.when(F.col("disclosure") >= remove_from, "remove").otherwise("generalise"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("terms")))
    base = F.transform("found", lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return (found.join(spans, "row", "left")
            .select("id", "text_hash", base.alias("base"), F.coalesce("terms", F.array().cast(SPAN)).alias("terms")))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced: ``[EMAIL]`` and the like, nothing for removed words, an initial for general ones.

    Of spans that overlap, the first counts, and what sticks out of it goes too.
    """
    def put(done: Column, span: Column) -> Column:
        own = F.when(span["kind"] == "remove", "").when(
            span["kind"] == "generalise", F.concat(F.substring(text, span["start"] + 1, F.lit(1)), F.lit("."))).otherwise(
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.concat(done["text"], F.array(between, own))).otherwise(done["text"]).alias("text"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("text"))
    return F.aggregate(ordered, start, put, lambda done: F.concat(
        F.array_join(done["text"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with personal data and the words that reveal it taken out of the texts. Null texts stay null."""
    spans = (personal_data(docs, id_col, text_col, **thresholds).where("size(base) > 0").dropDuplicates(["id", "text_hash"])
             .select(F.col("id").alias("_own_id"), F.col("text_hash").alias("_own_hash"), F.concat("base", "terms").alias("_spans")))
    own = F.col(id_col).eqNullSafe(F.col("_own_id")) & (F.xxhash64(whole_text(text_col)) == F.col("_own_hash"))
    return docs.join(spans, own, "left").withColumn(
        text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(masked(F.col(text_col), F.col("_spans")))).select(docs.columns)
