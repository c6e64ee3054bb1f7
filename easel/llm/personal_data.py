"""Personal data in texts: patterns find identifiers, co-occurrence finds what gives them away.

Identifiers (e-mail addresses, IP addresses, card and phone numbers) are the protected
entities.  A word of the same document discloses one when knowing the word removes most of
the doubt about it: their pointwise mutual information, log(p(w|e) / p(w)), against the
entity's own information, log(1 / p(e)), all from document counts over the corpus.  Most
identifiers occur once or twice, so p(w|e) leans on the other identifiers of the kind.
Words beyond the threshold are spans too, and ``sanitised`` generalises them.  Everything
is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.llm.staging import Stages
from easel.session import table_path

LOCAL = "[A-Za-z0-9._%+-]"
#: What each kind must contain at all, and its pattern.  Possessive repeats and the checks in
#: front give the leftmost longest matches in linear time; a card's chain of digits is taken
#: only if it has 13 to 19 of them.
PATTERNS = {
    "email": ("@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
}


def spans(text: Column, pattern: str) -> Column:
    """Every match as (start, end, value); code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def add(done: Column, x: Column) -> Column:
        last = F.when(F.size(done) > 0, F.element_at(done, -1)["end"]).otherwise(0)
        start = last + F.length(x["gap"])
        new = F.struct(start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value"))
        return F.when(x["value"].isNull(), done).otherwise(F.concat(done, F.array(new)))

    return F.when(F.size(found) > 0, F.aggregate(sized, none, add)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum: every second one from the right counts double."""
    digits = F.reverse(_digits(value))
    doubled = F.translate(digits, "0123456789", "0246813579")
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(i % 2 == 1, F.substring(digits, i, F.lit(1))).otherwise(F.substring(doubled, i, F.lit(1))).cast("int"))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+(?=.)", "")).between(1, 3) & (F.coalesce(F.substring(F.regexp_replace(p, "^0+(?=.)", ""), 1, 3).cast("int"), F.lit(0)) <= 255)),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _base(text: Column, kind: str) -> Column:
    """Valid identifiers of one kind as (kind, start, end, value)."""
    must, pattern = PATTERNS[kind]
    found = F.filter(spans(text, pattern), lambda x: CHECKS[kind](x["value"]))
    found = F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, value: string>>)")
    return F.when(F.contains(text, F.lit(must)), found).otherwise(none) if must else found


def _words(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"\P{L}+"), lambda w: w != ""))


def _revealing(texts: DataFrame, base: DataFrame, threshold: float, stages: Stages) -> DataFrame:
    """(row, word) of every word that discloses an identifier of its document."""
    total = base.agg(F.count("*").alias("n"), *[F.count_if(F.array_contains("base.kind", k)).alias(k) for k in PATTERNS]).first()
    entities = base.select("row", F.explode("base").alias("x")).select("row", "x.kind", "x.value").distinct()
    counts = entities.groupBy("kind", "value").agg(F.count("*").alias("n_entity"))
    # Identifiers of one kind that only this document holds have the same counts: one stands for all.
    entity = F.when(F.col("n_entity") > 1, F.col("value")).otherwise(F.concat(F.lit("row "), "row"))
    held = stages.save(entities.join(counts, ["kind", "value"]).select("row", "kind", entity.alias("entity"), "n_entity").distinct())
    most = held.agg(F.max("n_entity")).first()[0] or 1
    own = lambda n_entity: F.log((total["n"] + 1) / n_entity)
    rarity = F.log((total["n"] + 1) / (F.col("n_word") + 1))

    near = base.where("text is not null").select("row", *[F.array_contains("base.kind", k).cast("long").alias(k) for k in PATTERNS], F.explode(_words(F.col("text"))).alias("word"))
    by_kind = near.groupBy("word").agg(*[F.sum(k).alias(k) for k in PATTERNS])
    # No word gives more than its own rarity, so common ones are left out before they meet identifiers.
    words = texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word")).where(rarity >= threshold * own(F.lit(most)))
    words = stages.save(words.join(by_kind, "word"))
    met = near.select("row", "word").join(words, "word").join(held, "row").where(rarity >= threshold * own(F.col("n_entity")))
    of_kind = lambda pick: F.coalesce(*[F.when(F.col("kind") == k, pick(k)) for k in PATTERNS])
    met = stages.save(met.select("row", "word", "kind", "entity", "n_entity", "n_word", of_kind(F.col).alias("n_near")))
    both = met.groupBy("kind", "entity", "word", "n_entity", "n_word", "n_near").agg(F.count("*").alias("n_both"))
    # One more document counts for the identifier, with the word as likely as beside others of the kind, and one for the word.
    others = F.coalesce(F.try_divide(F.col("n_near") - F.col("n_both"), of_kind(lambda k: F.lit(total[k])) - F.col("n_entity")), F.lit(0.0))
    gives = F.log((F.col("n_both") + others) / (F.col("n_entity") + 1)) + rarity
    reveals = both.where(gives >= threshold * own(F.col("n_entity"))).select("kind", "entity", "word")
    return met.join(reveals, ["kind", "entity", "word"]).select("row", "word").distinct()


def _places(base: DataFrame, reveals: DataFrame) -> DataFrame:
    """(row, terms): every place of a document's revealing words outside its identifiers."""
    pieces = base.join(reveals.select("row").distinct(), "row").select("row", F.posexplode(F.regexp_extract_all("text", F.lit(r"\P{L}*+\p{L}++"), F.lit(0))).alias("i", "piece"))
    word = F.regexp_replace("piece", r"^\P{L}++", "")
    end = F.sum(F.length("piece")).over(Window.partitionBy("row").orderBy("i")).cast("int")
    placed = pieces.select("row", F.lower(word).alias("word"), (end - F.length(word)).alias("start"), end.alias("end"))
    terms = placed.join(reveals, ["row", "word"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms"))
    inside = lambda t: F.exists("base", lambda x: (x["start"] < t["end"]) & (t["start"] < x["end"]))
    return terms.join(base.select("row", "base"), "row").select("row", F.filter("terms", lambda t: ~inside(t)).alias("terms"))


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` (doc_id, text) rows as (doc_id, found): all spans (kind, start, end).

    Kinds come in the order email, ip, card, phone, term, each by start.  A ``term`` is a
    word, of any length and anywhere in the document, that discloses an identifier in it:
    the share of the identifier's information that the word gives is ``threshold`` or more.
    All its places outside identifiers are spans.  A null text counts as empty and has no
    spans; rows with a null or repeated ``doc_id`` each get their own.
    """
    stages = Stages(docs.sparkSession, "personal_data")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    base = texts.withColumn("base", F.concat(*[_base(F.col("text"), k) for k in PATTERNS]))
    base = stages.save(base.select("doc_id", F.monotonically_increasing_id().alias("row"), "base", F.when(F.size("base") > 0, F.col("text")).alias("text")))
    terms = _places(base, stages.save(_revealing(texts, base, threshold, stages)))
    plain = F.transform("base", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return base.select("doc_id", "row", "base").join(terms, "row", "left").select("doc_id", F.when(F.col("terms").isNull(), plain).otherwise(F.concat(plain, "terms")).alias("found"))


def sanitised(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, x: Column) -> Column:
        more = F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit("<"), x["kind"], F.lit(">"))
        return F.when(x["start"] < done["at"], done).otherwise(F.struct(x["end"].alias("at"), more.alias("text")))

    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.aggregate(ordered, start, step, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")))
    named = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(named(base).cast("binary"), 256).alias("base_sha256"), named(F.col("found")).alias("spans"))
