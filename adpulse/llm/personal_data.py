"""Personal data in texts: fixed forms, and identifiers learnt from their contexts.

E-mail and IP addresses, payment cards and phone numbers of a known form are
the seeds. The words before a seed are a lexical pattern. Patterns and the
tokens they introduce make a graph, which is scored in turns: a pattern is as
good as the identifiers of one kind it introduces outweigh the ordinary numbers,
a token as good as the patterns that introduce it. Tokens that good patterns
introduce are added as identifiers even though no fixed form covers them, and may
support further patterns in the next turn, until a turn adds none.

All of it is DataFrame expressions. The texts are read once; the graph holds
only tokens with six digits or an @; groups of digits next to each other also
count as one token, as numbers are often written so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.folders import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the conditions on what precedes a match keep the
# search linear in the text; \G lets a match begin where the last one ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a search to be worth while.
_SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "\\+", "token": "[0-9@]",
          "group": r"[0-9).] [-/(+0-9]"}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
_DIGITS = (r"(?![0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-]))(?:\([0-9]++\)|\+?[0-9])[0-9()/.-]*+"
           r"(?![^\x20\x09-\x0D,;:!?\"'])")
_GROUP = rf"(?<![^\x20\x09-\x0D(\"'\[]){_DIGITS}(?:\x20(?:[-/]\x20)?{_DIGITS})++"
# Dates, times, amounts and web addresses, which identify nobody.
_ORDINARY = (r"^[(\"']*(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?:t[0-9:.+-]+z?)?|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4}"
             r"|[0-9]{1,2}:[0-9]{2}:[0-9]{2}|[$€£]?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?[%€]?|[$€£][0-9.]+"
             r"|[0-9]+[.,][0-9]{1,2}[%€]?|(?:https?://|www\.).*)$")
# Plain numbers with fewer digits than a phone number of fixed form.
_AMOUNT = r"^[(\"']*[0-9]{1,9}$"
_BLOCK = 256


def _running_totals(lengths: Column) -> Column:
    """Sum of the lengths before each element, in blocks so that long arrays stay cheap."""
    def totals(values: Column) -> Column:
        return F.aggregate(
            values, F.array(F.lit(0)),
            lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK))
    before = totals(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, n: a + n)))
    # Pairing blocks with the sums before them works those out once, not for every element.
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda b, earlier: F.transform(
        F.slice(totals(b), 1, F.size(b)), lambda n: n + earlier)))


def _matches(table: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Add `_kind`: an array of (start, end, match, text before it) for each match of a pattern in `text`.

    The text before reaches back over two earlier matches, each of which may be a word.
    """
    name, found, gaps, starts = f"_{kind}", f"_{kind}_found", f"_{kind}_gaps", f"_{kind}_starts"
    table = table.withColumn(found, F.when(
        F.col("text").rlike(_SIGNS[kind]), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    some = F.size(found) > 0
    table = table.withColumn(gaps, F.when(some, F.split("text", pattern, -1)))
    table = table.withColumn(starts, F.when(some, _running_totals(F.zip_with(
        F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match)))))

    def ending(texts: str, i: Column) -> Column:
        return F.substring(F.get(F.col(texts), i), -80, 80)

    spans = F.transform(F.col(found), lambda match, i: F.struct(
        (F.col(starts)[i] + F.length(F.col(gaps)[i])).alias("start"),
        (F.col(starts)[i] + F.length(F.col(gaps)[i]) + F.length(match)).alias("end"),
        match.alias("match"), F.concat_ws(
            "", ending(gaps, i - 2), ending(found, i - 2), ending(gaps, i - 1), ending(found, i - 1), ending(gaps, i)).alias("before")))
    return table.withColumn(name, F.when(some, spans)).drop(found, gaps, starts)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    plain = F.reverse(digits)
    doubled = F.translate(plain, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + F.when(
        i % 2 == 1, F.substring(plain, i, F.lit(1))).otherwise(F.substring(doubled, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(14, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _nothing() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int>>")


def _spans(number: int, kind: str) -> Column:
    """The valid matches of one kind as spans."""
    return F.coalesce(F.transform(f"_{kind}", lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"))), _nothing())


def _introduced(name: str, kind: Column) -> Column:
    """Matches with their pattern, the two words before, where # stands for any with a digit or @.

    The pattern is empty where there are no two words, or none but such.
    """
    def pattern(before: Column) -> Column:
        words = F.regexp_extract(F.substring(before, -80, 80),
                                 r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$", 1)
        plain = F.regexp_replace(F.lower(words), r"[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+", "#")
        return F.when(plain.rlike(r"^#[\x20\x09-\x0D]+#$"), "").otherwise(plain)

    tokens = F.transform(name, lambda m: F.struct(
        m["start"].alias("start"), F.rtrim(m["match"], F.lit(".,;:!?)\"'")).alias("token"),
        pattern(m["before"]).alias("pattern"), kind.cast("int").alias("kind")))
    return F.coalesce(tokens, F.array().cast("array<struct<start:int,token:string,pattern:string,kind:int>>"))


def locate(texts: DataFrame) -> DataFrame:
    """Replace `text` by `base`, the spans of fixed form, and `tokens`, what may be an identifier.

    Spans are (start, kind, end) in code points with the end exclusive, ordered
    by start and then in the order of KINDS. A null text has none. `tokens` are
    (start, token, pattern, kind), the kind null for what has no fixed form. Those
    without a pattern can still be identifiers that other places tell.
    """
    table = texts.withColumn("text", F.coalesce("text", F.lit("")))
    for kind, pattern in FORMS.items():
        table = _matches(table, kind, pattern)
        table = table.withColumn(f"_{kind}", F.filter(f"_{kind}", lambda m: _valid(kind, m["match"])))
    for kind, pattern in (("token", _TOKEN), ("group", _GROUP)):
        table = _matches(table, kind, pattern)
        table = table.withColumn(f"_{kind}", F.filter(
            f"_{kind}", lambda m: m["match"].contains("@") | (F.length(_digits(m["match"])) >= 6)))
    seeds = [_introduced(f"_{kind}", F.lit(number)) for number, kind in enumerate(FORMS)]
    return table.withColumns({
        "base": F.array_sort(F.concat(*[_spans(number, kind) for number, kind in enumerate(FORMS)])),
        "tokens": F.concat(*seeds, _introduced("_token", F.lit(None)), _introduced("_group", F.lit(None))),
    }).drop("text", "_token", "_group", *[f"_{kind}" for kind in FORMS])


def discover(tokens: DataFrame, support: int = 3, confidence: float = 0.8) -> DataFrame:
    """Identifiers (token, kind) that good patterns introduce, from rows (token, pattern, kind or null).

    A pattern counts once `support` different identifiers of one kind follow it.
    Its score is their share among them and the ordinary numbers that follow it,
    one more added; tokens not known as either do not matter. A token's score is
    one minus the product of its patterns' doubts. A short plain number, which may
    be an amount after any words, needs two patterns. Turns end when one adds nothing.
    """
    edges = stored(tokens.where("pattern != ''").groupBy("pattern", F.lower("token").alias("token")).agg(F.max("kind").alias("seed"))
                   .withColumn("ordinary", F.col("seed").isNull() & F.col("token").rlike(_ORDINARY)), "pattern-graph")
    seeds = edges.where("seed is not null").select("token", F.col("seed").alias("kind")).distinct()
    ordinary = edges.where("ordinary").groupBy("pattern").agg(F.count("*").alias("bad"))
    open_edges = edges.where("seed is null and not ordinary")
    found, count = seeds.where("false"), 0
    while True:
        patterns = (edges.join(seeds.union(found).distinct(), "token").groupBy("pattern", "kind").agg(F.count("*").alias("good"))
                    .where(F.col("good") >= support).join(ordinary, "pattern", "left")
                    .select("pattern", "kind", (F.col("good") / (F.col("good") + F.coalesce("bad", F.lit(0)) + 1)).alias("score")))
        # Only e-mail addresses have an @.
        taken = (open_edges.join(found, "token", "left_anti").join(patterns, "pattern")
                 .where(F.col("token").contains("@") == (F.col("kind") == KINDS.index("email"))).groupBy("token", "kind")
                 .agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("score"), F.count("*").alias("patterns"))
                 .where((F.col("score") >= confidence) & (~F.col("token").rlike(_AMOUNT) | (F.col("patterns") > 1)))
                 .groupBy("token").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))
        found, before = stored(found.union(taken), "identifiers"), count
        count = found.count()
        if count == before:
            return found


def personal_data(documents: DataFrame, **settings) -> DataFrame:
    """Spans of personal data of every row: `doc_id`, `row_key`, `base` and `spans` (base ones and learnt ones).

    `row_key` is a hash of doc_id and text that joins the spans to their text.
    Rows that repeat, and doc_ids that do, keep a row each; null texts have no spans.
    """
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    located = stored(locate(rows), "personal-data")
    tokens = located.select("row_key", F.explode("tokens").alias("t")).select("row_key", "t.*")
    learnt = discover(tokens.select("token", "pattern", "kind"), **settings)
    added = (tokens.where("kind is null").withColumn("lowered", F.lower("token"))
             .join(learnt.select(F.col("token").alias("lowered"), F.col("kind").alias("learnt")), "lowered")
             .groupBy("row_key").agg(F.collect_set(F.struct(
                 "start", F.col("learnt").alias("kind"), (F.col("start") + F.length("token")).alias("end"))).alias("added")))
    fresh = F.filter("added", lambda a: ~F.exists("base", lambda s: (s["start"] < a["end"]) & (s["end"] > a["start"])))

    def wider(a: Column, b: Column) -> Column:
        longer = b["end"] - b["start"] > a["end"] - a["start"]
        return (b["start"] < a["end"]) & (b["end"] > a["start"]) & longer

    # A number may be found both whole and by one of its groups.
    whole = F.filter("fresh", lambda a: ~F.exists("fresh", lambda b: wider(a, b)))
    return located.join(added, "row_key", "left").withColumn("fresh", fresh).select(
        "doc_id", "row_key", "base", F.array_sort(F.concat("base", F.coalesce(whole, _nothing()))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(a["parts"], F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), names[s["kind"]])).alias("parts"))))
    return F.when(F.size(spans) > 0, F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
