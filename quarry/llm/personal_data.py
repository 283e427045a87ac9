"""Find personal data, and the terms near it that would give a removed value away.

Addresses and numbers are matched by pattern. Removing them isn't enough where
a neighbouring term occurs almost only beside one value: whoever knows the term
knows the value. Co-occurrence over the whole corpus measures that. A term's
disclosure is the chance of the value once the term is known; its negative
logarithm is the information that is still missing. Terms that leave at most
one bit open are generalised, those that leave a third of a bit are removed.
Texts without the term change nothing, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, table
from quarry.operators.joins import join_small

KINDS = ("email", "ip", "card", "phone", "term")

#: Each starts only where a leftmost match can start and never gives back what it took, so long texts
#: take time in proportion to their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
_SIGN = {"email": "@", "phone": "+"}
_BYTE = "0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A term has 4 to so many letters.
TERM_LETTERS = 100
TERM = rf"(?<!\p{{L}})\p{{L}}{{4,{TERM_LETTERS}}}+(?!\p{{L}})"
CONTEXT_CHARACTERS = 60
#: How many further texts with the term but without the value its estimate starts from, so that chance neighbours count
#: for less. Values of more texts meet more terms by chance: each doubling of their texts adds as many.
PRIOR_TEXTS = 1.0
GENERALISE_FROM, REMOVE_FROM = 0.5, 0.8

_FOUND = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _spans(text: Column, pattern: str | Column) -> Column:
    """Start, end and value of all matches, from the matches and the text between them."""
    places = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(done: Column, next_: Column) -> Column:
        start = done["at"] + F.length(next_["gap"])
        end = start + F.length(next_["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), next_["value"].alias("value")))).alias("spans"))

    return F.aggregate(F.filter(places, lambda p: p["value"].isNotNull()), empty, add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 above 9."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = _digits(value)
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def protected_values(text: Column) -> Column:
    """All addresses and numbers of a text by start and kind; offsets count code points."""
    return F.array_sort(F.concat(*[_values(text, kind, rank) for rank, kind in enumerate(PATTERNS)]))


def _values(text: Column, kind: str, rank: int) -> Column:
    sign = F.contains(text, F.lit(_SIGN[kind])) if kind in _SIGN else text.rlike("[0-9][0-9. -]*[0-9]")
    kept = F.filter(_spans(text, PATTERNS[kind]), lambda s: _holds(kind, s["value"]))
    return F.when(sign, F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
        s["value"].alias("value")))).otherwise(F.array().cast(_FOUND))


def disclosing_terms(texts: DataFrame, *, context: int = CONTEXT_CHARACTERS, prior_texts: float = PRIOR_TEXTS,
                     threshold: float = GENERALISE_FROM) -> DataFrame:
    """Each ``term`` that reveals a protected value beside it, and its ``disclosure``.

    ``texts`` has ``text_id``, ``text`` and ``values`` of every text; copies share
    their ``text_id`` and count once. A term is a word that lies, at least in part,
    within ``context`` characters of the value. Its disclosure is the share of the
    texts with the term in which it stands beside the value, smoothed by ``prior_texts``.

    Most neighbours of values are common words. The texts with values show that
    already, so only the few terms left are counted text by text in all texts.
    """
    def terms_beside(v: Column) -> Column:
        start = F.greatest(v["start"] - context - TERM_LETTERS, F.lit(0))
        before = F.regexp_extract(F.substring("lowered", start + 1, v["start"] - start), rf"(?s)\p{{L}}*.{{0,{context}}}\z", 0)
        after = F.regexp_extract(F.substring("lowered", v["end"] + 1, F.lit(context + TERM_LETTERS)), rf"(?s)^.{{0,{context}}}\p{{L}}*+", 0)
        return F.concat(*[F.regexp_extract_all(side, F.lit(TERM), F.lit(0)) for side in (before, after)])

    near = stored(texts.where(F.size("values") > 0).withColumn("lowered", _lowered(F.col("text"))).select("text_id", F.inline(
        F.transform("values", lambda v: F.struct(F.lower(v["value"]).alias("value"), terms_beside(v).alias("terms"))))),
        "disclosure-contexts")
    values = near.select("value", "text_id").distinct().groupBy("value").agg(F.count("*").alias("of_value"))
    pairs = near.select("value", F.explode("terms").alias("term"), "text_id").distinct().groupBy("value", "term").agg(
        F.count("*").alias("together"))
    # texts fall into 64 classes by their ids; a term has at least as many different texts as classes
    least = _words(texts.where(F.size("values") > 0)).groupBy("term").agg(
        F.expr("bit_count(bit_or(shiftleft(1L, int(pmod(xxhash64(text_id), 64)))))").alias("least"))
    chance = prior_texts * (1 + F.log2("of_value"))
    possible = stored(pairs.join(values, "value").join(least, "term", "left").where(
        F.col("together") / (F.coalesce("least", F.lit(0)) + chance) >= threshold).select("term", "together", chance.alias("chance")),
        "disclosure-possible")
    neighbours = stored(possible.select("term").distinct(), "disclosure-neighbours")
    words = _words(texts.select(F.xxhash64("text_id").alias("text_id"), "text"))  # short ids, as they move with each word
    terms = join_small(words, neighbours, "term", "left_semi").distinct().groupBy("term").agg(F.count("*").alias("of_term"))
    return (possible.join(terms, "term")
            .groupBy("term").agg(F.max(F.col("together") / (F.col("of_term") + F.col("chance"))).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def _lowered(text: Column) -> Column:
    """Lower case with all places kept: only this capital would grow."""
    return F.lower(F.replace(text, F.lit("\u0130"), F.lit("i")))


def _words(texts: DataFrame) -> DataFrame:
    """The different words of each text that can be terms."""
    words = F.array_distinct(F.split(_lowered(F.col("text")), r"[^\p{L}]+"))
    return texts.select("text_id", F.explode(words).alias("term")).where(F.length("term").between(4, TERM_LETTERS))


def term_places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the ``terms`` in ``texts``, as ``text_id`` and an array ``terms``, once for copies; texts without any are left out."""
    terms = stored(terms, "disclosing-terms")
    held = stored(join_small(_words(texts), terms, "term").groupBy("text_id").agg(
        F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("held")), "texts-with-terms")
    any_term = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys("held"), "|"), F.lit(r")(?!\p{L})"))
    return join_small(texts.select("text_id", "text"), held, "text_id").select(
        "text_id", F.transform(_spans(_lowered(F.col("text")), any_term), lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index("term")).alias("rank"), F.lit("term").alias("kind"),
            s["end"].alias("end"), F.lit(None).cast("string").alias("value"),
            F.element_at("held", s["value"]).alias("disclosure"))).alias("terms")).dropDuplicates(["text_id"])


def _identified(docs: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select("*", F.sha2(whole, 256).alias("text_id"), whole.alias("text_"))


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key and ``spans``: kind, start, end, value and disclosure of everything to hide.

    Spans are ordered by start, then kind (email, ip, card, phone, term), and
    may overlap. A disclosing term is listed wherever it stands, also in texts
    without the value. Null and empty texts have none. Repeated rows have equal spans.
    """
    texts = stored(_identified(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text").select(
        "key", "text_id", F.col("text_").alias("text")).withColumn("values", protected_values(F.col("text"))), "texts-with-values")
    terms = term_places(texts, disclosing_terms(texts))
    kind = "array<struct<start:int,rank:int,kind:string,end:int,value:string,disclosure:double>>"
    base = F.transform("values", lambda v: F.struct(
        v["start"], v["rank"], v["kind"], v["end"], v["value"], F.lit(1.0))).cast(kind)
    return texts.select("key", "text_id", "values").join(terms, "text_id", "left").select(
        F.col("key").alias(key), "text_id",
        F.array_sort(F.concat(base, F.coalesce(F.col("terms").cast(kind), F.array().cast(kind)))).alias("spans"))


def hidden(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; nearly certain terms go without a trace."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] != "term", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).when(
            span["disclosure"] < REMOVE_FROM, F.lit("[TERM]")).otherwise(F.lit(""))
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))).otherwise(F.struct(
                span["end"].alias("at"), F.concat(
                    done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), label).alias("text")))

    end = F.aggregate(spans, start, add)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(end["text"], F.substring(text, end["at"] + 1, F.length(text))))


def hide_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms hidden in ``text``; all else stays as it is."""
    spans = find_personal_data(docs, key=key, text=text).where(F.size("spans") > 0).select(
        F.col("text_id").alias("_text_id"), F.col("spans").alias("_spans")).dropDuplicates(["_text_id"])
    marked = docs.withColumn("_text_id", F.sha2(F.coalesce(text, F.lit("")), 256))
    return (marked.join(spans, "_text_id", "left")
            .withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(hidden(F.col(text), F.col("_spans"))))
            .select(*docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
