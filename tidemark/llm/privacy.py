"""Finds personal data, and the terms that give it away, with DataFrame functions only.

Protected entities are e-mail addresses, IP addresses, card and phone numbers,
found by patterns and their checks.  A term in a text with an entity can reveal it
even when the entity itself is removed.  How strongly is measured on the corpus: the
normalised pointwise mutual information of term and entity,

    1 - log(n(t) / n(t, e)) / log(N / n(e)),

with the number of texts that hold the term, the entity, both of them, and all
texts; each copy of a text counts.  It is 1 where the term occurs only in texts
with that entity.  Terms at or above ``disclosure`` that were seen with the entity
in ``contexts`` different texts, or near it in as many different passages, are
marked too, wherever they stand in a text that holds the entity.  Copies of a text
or passage count once as evidence, and so do near copies that share their sketch,
the least hash of three words in a row.

Offsets are code points, ends exclusive.  NULL and empty texts hold nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

LOCAL = "[A-Za-z0-9._%+-]"
#: Leftmost, non-overlapping matches; possessive, so long runs neither backtrack nor recurse.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
NEAR = 80  # code points on either side of an entity that make a passage
#: Runs of letters; e-mail addresses are matched whole, so that none of their parts is a word.
WORD = rf"{PATTERNS['email']}|\p{{L}}++"


def _valid(kind: Column, found: Column) -> Column:
    """Whether a match of its kind's pattern passes the kind's check."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.length(digits)
    return (F.when(kind == "ip", found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
            .when(kind == "card", F.when(size.between(16, 19), F.call_function("luhn_check", digits)).otherwise(False))
            .when(kind == "phone", size.between(8, 15)).otherwise(True))


def located(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """The columns of ``texts`` (with key) but text, for each match of a pattern, with its kind, start, end and found."""
    text, own = F.col("text"), [c for c in texts.columns if c != "text"]
    parts = [F.struct(F.lit(kind).alias("kind"), F.split(text, pattern, -1).alias("gaps"),
                      F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
             for kind, pattern in patterns.items()]
    each = texts.select(*own, F.explode(F.array(*parts)).alias("part")).where(F.size("part.found") > 0)
    each = each.select(*own, "part.kind", F.posexplode(F.arrays_zip("part.gaps", "part.found"))).where(
        "col.found is not null").select(*own, "kind", "pos", F.length("col.gaps").alias("gap"), "col.found")
    so_far = Window.partitionBy("key", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far).cast("int")
    return each.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).drop("pos", "gap")


def entities(texts: DataFrame) -> DataFrame:
    """A row of ``located`` with its number for each entity of ``texts``, distinct ones with key and text."""
    entity = F.xxhash64("kind", F.when(F.col("kind") == "email", F.lower("found")).otherwise(
        F.regexp_replace("found", "[^0-9.]", "")))
    return located(texts, PATTERNS).where(_valid(F.col("kind"), F.col("found"))).withColumn("entity", entity)


def words_of(text: Column) -> Column:
    """The words of WORD in lower case, in order."""
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda word: ~F.contains(word, F.lit("@")))


def nearby_terms(found: DataFrame, held: DataFrame) -> DataFrame:
    """Rows (class, entity, context, term): words near each entity, with a hash of the passage."""
    places = found.groupBy("key").agg(F.collect_list(F.struct("class", "entity", "start", "end")).alias("places"))
    found = held.join(places, "key").select("text", F.explode("places").alias("p")).select("text", "p.*")
    low = F.greatest(F.col("start") - NEAR, F.lit(0))
    sides = F.array(
        F.struct((low > 0).alias("cut left"), F.lit(False).alias("cut right"),
                 F.expr(f"substring(text, greatest(start - {NEAR}, 0) + 1, least(start, {NEAR}))").alias("side")),
        F.struct(F.lit(False).alias("cut left"), (F.col("end") + NEAR < F.length("text")).alias("cut right"),
                 F.expr(f"substring(text, end + 1, {NEAR})").alias("side")))
    rows = found.select("class", "entity", F.explode(sides).alias("s")).select("class", "entity", "s.*")
    whole = F.when(F.col("cut left"), F.regexp_replace("side", r"^\p{L}++", "")).when(
        F.col("cut right"), F.regexp_replace("side", r"(?<!\p{L})\p{L}++$", "")).otherwise(F.col("side"))
    return rows.select("class", "entity", F.xxhash64(F.lower("side")).alias("context"), F.explode(F.array_distinct(words_of(whole))).alias("term"))


def disclosing(found: DataFrame, held: DataFrame, texts: DataFrame, disclosure: float, contexts: int) -> DataFrame:
    """Rows (class, term) whose mutual information over ``texts`` reaches ``disclosure``.

    Entities of the same texts give the same counts: they form a class, which is counted once.
    """
    near = nearby_terms(found, held).groupBy("class", "entity", "term").agg(F.countDistinct("context").alias("passages"))
    near = checkpointed(near.where(F.col("passages") >= contexts).select("class", "term").distinct())
    words = F.col("words")
    sketch = F.array_min(F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2))))
    read = held.join(found.select("key").distinct(), "key").select("key", "copies", words_of(F.col("text")).alias("words"))
    read = read.select("key", "copies", sketch.alias("sketch"), F.array_distinct("words").alias("words"))
    holders = checkpointed(read.join(found.select("key", "class").distinct(), "key").drop("key"))
    alone = holders.groupBy("class").agg(F.sum("copies").alias("with_entity"), F.countDistinct("sketch").alias("texts"))
    # a class in fewer texts has no term that was seen with it in enough of them
    alone = alone.join(near.select("class", F.lit(True).alias("near")).distinct(), "class", "left").where(
        (F.col("texts") >= contexts) | F.col("near")).select("class", "with_entity")
    both = holders.join(alone, "class").select("class", "with_entity", "copies", "sketch", F.explode("words").alias("term"))
    both = both.groupBy("class", "with_entity", "term").agg(F.sum("copies").alias("both"), F.countDistinct("sketch").alias("texts"))
    both = checkpointed(both.join(near.withColumn("near", F.lit(True)), ["class", "term"], "left").where(
        (F.col("texts") >= contexts) | F.col("near")))
    seen = texts.select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("with_term"))
    total = F.greatest(F.lit(texts.count()), F.col("with_entity") + 1)
    strength = 1 - F.log(F.greatest(F.col("with_term") / F.col("both"), F.lit(1.0))) / F.log(total / F.col("with_entity"))
    return both.join(seen, "term").where(strength >= disclosure).select("class", "term")


def classed(found: DataFrame) -> DataFrame:
    """``found`` with ``class``: the same for entities that occur in the same texts, told by two hashes of all their keys."""
    hashes = (F.hex(F.bit_xor(F.xxhash64("key", F.lit(k)))) for k in range(2))
    classes = found.select("key", "entity").distinct().groupBy("entity").agg(F.concat_ws(" ", *hashes).alias("class"))
    return found.join(classes, "entity")


def find_private(docs: DataFrame, disclosure: float = 0.8, contexts: int = 3) -> DataFrame:
    """``docs`` with ``private``: an array of (rank, start, end, kind), by kind and then start.

    Kinds rank as in KINDS.  Every row stays; a column named ``private`` is replaced.
    """
    key = F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary"))
    texts = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    held = texts.where(F.col("text").rlike("[0-9@]")).groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    held = checkpointed(held)
    found = checkpointed(classed(checkpointed(entities(held))))
    wanted = checkpointed(found.select("key", "class").distinct().join(disclosing(found, held, texts, disclosure, contexts), "class")
                          .select("key", "term").distinct())
    marked = held.select("key", "text").join(wanted.select("key").distinct(), "key", "left_semi")
    terms = located(marked, {"term": WORD}).withColumn("term", F.lower("found")).join(wanted, ["key", "term"]).select(
        "key", "kind", "start", "end")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    spans = found.select("key", "kind", "start", "end").union(terms).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("private"))
    spans = spans.withColumnRenamed("key", "private key")
    rest = docs.drop("private")
    return rest.join(spans, key == F.col("private key"), "left").drop("private key").withColumn(
        "private", F.coalesce("private", F.array().cast("array<struct<rank:int,start:int,end:int,kind:string>>")))


def redacted(text: Column, private: Column) -> Column:
    """The text with each marked span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(private, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    def step(state: Column, span: Column) -> Column:
        more = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.when(span["start"] >= state["at"], more).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))
    return F.aggregate(ordered, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
