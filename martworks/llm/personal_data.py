"""Finding personal data: known formats, and identifiers that their contexts give away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by format. They
are also the seeds of a search by context: the word in front of a seed becomes a pattern,
patterns and the tokens that follow them form a graph, and scores go back and forth along
it for a few rounds. A pattern scores by the share of its tokens that are personal data, a
token by the patterns it follows. Tokens behind high-confidence patterns are reported too.

Everything runs in Spark's own expressions. One pass reads the texts; the graph holds only
tokens with a digit or an at sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_table
from martworks.operators.lineage import materialize

# Each expression finds the same leftmost matches as the plain one in its comment, without
# trying again inside a run of characters that has already been read.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
_BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A word, blanks, and a token with a digit or an at sign.
CONTEXT = r"(?<![^\s])[^\s0-9@]++\x20++[^\s0-9@]*+[0-9@][^\s]*+"

#: Shorter tokens are not taken for identifiers by their context alone.
LEAST_TOKEN = 6
ROUNDS = 3
#: A pattern reports tokens if it has been seen before this many different seeds, and this
#: share of its tokens scores as personal data.
LEAST_SEEDS = 5
LEAST_CONFIDENCE = 0.8


def find_all(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match as start, end (code points) and value."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Between the matches lies what splitting by the same pattern leaves.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        match = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(part["value"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], F.array(match))).alias("found"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), add,
                         lambda state: state["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit at the end of a string of digits is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {"email": F.lit(True),
            "ip": F.regexp_like(value, F.lit(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$")),
            "card": F.when(size.between(14, 19), luhn(_digits(value))).otherwise(False),
            "phone": size.between(10, 15)}[kind]


def _spans_of(text: Column, kind: str) -> Column:
    right = F.filter(find_all(text, PATTERNS[kind]), lambda match: _valid(kind, match["value"]))
    return F.transform(right, lambda match: F.struct(
        match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), match["end"].alias("end"),
        match["value"].alias("value")))


def format_spans(text: Column) -> Column:
    """Spans found by format, as an array of start, kind (its place in KINDS), end and value."""
    return F.array_sort(F.concat(*[_spans_of(text, kind) for kind in KINDS]))


def _graph(found: DataFrame) -> DataFrame:
    """One row per context: pattern, token, its place, and the kind of the seed that begins in it.
    A seed is a token as a whole, blanks included; other tokens end at a blank and have at least
    ``LEAST_TOKEN`` characters."""
    token = F.regexp_replace(F.regexp_extract("c.value", r"\x20([^\x20]+)$", 1), r"[^\w]+$", "")
    start = F.col("c.start") + F.length("c.value") - F.length(F.regexp_extract("c.value", r"\x20([^\x20]+)$", 1))
    rows = found.where(F.size("contexts") > 0).select("doc_id", "spans", F.explode("contexts").alias("c")).select(
        "doc_id", "spans", F.lower(F.regexp_extract("c.value", r"^[^\x20]+", 0)).alias("pattern"),
        token.alias("token"), start.alias("start"), (start + F.length(token)).alias("end"))
    span = F.get(F.filter("spans", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"])), F.lit(0))
    # What stands inside a seed has no context of its own.
    return (rows.withColumn("span", span)
            .where(F.when(F.col("span").isNull(), F.length("token") >= LEAST_TOKEN)
                   .otherwise(F.col("span.start") >= F.col("start")))
            .select("doc_id", "pattern", F.coalesce("span.value", "token").alias("token"), "start", "end",
                    F.col("span.kind").alias("seed")))


def confident_patterns(graph: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """pattern and kind of the patterns that mark personal data. ``graph`` should be stored."""
    edges = graph.groupBy("pattern", "token").agg(F.max("seed").alias("seed"))
    # Only tokens of a pattern with a seed can ever gain a score.
    seeded = edges.where("seed is not null").groupBy("pattern").agg(
        F.count("*").alias("seeds"), F.mode("seed").alias("kind")).where(F.col("seeds") >= LEAST_SEEDS)
    edges = materialize(edges.join(seeded, "pattern"))
    known = (F.col("seed") == F.col("kind")).cast("double")
    scored = edges.withColumn("score", F.coalesce(known, F.lit(0.0)))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"))
        tokens = edges.join(patterns, "pattern").groupBy("token").agg(F.avg("confidence").alias("score"))
        scored = materialize(edges.join(tokens, "token").withColumn(
            "score", F.when(F.col("seed").isNotNull(), known).otherwise(F.col("score"))))
    return (scored.groupBy("pattern", "kind").agg(F.avg("score").alias("confidence"))
            .where(F.col("confidence") >= LEAST_CONFIDENCE).select("pattern", "kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` (spans found by format) and ``spans`` (those and the ones found by
    context), each sorted by start and kind. A null text has none. Rows that repeat a doc_id
    share what is found by context."""
    text = F.coalesce("text", F.lit(""))
    found = materialize(docs.select("doc_id", text.alias("text")).select(
        "doc_id", format_spans(F.col("text")).alias("spans"), find_all(F.col("text"), CONTEXT).alias("contexts")))
    graph = materialize(_graph(found))
    more = (graph.where("seed is null").join(confident_patterns(graph), "pattern")
            .groupBy("doc_id").agg(F.collect_set(F.struct(
                "start", F.col("kind").alias("kind"), "end")).alias("more")))
    joined = found.alias("f").join(more.withColumnRenamed("doc_id", "id"), F.expr("f.doc_id <=> id"), "left")
    base = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return joined.select("doc_id", base.alias("base"), "more").select("doc_id", "base", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets. Spans must not overlap."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    done = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda state, s: F.struct(
        F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                 F.get(names, s["kind"])).alias("out"), s["end"].alias("at")))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind and as spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
