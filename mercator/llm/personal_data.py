"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers.

Two layers run in the JVM. The base layer takes what has an exact form: a pattern
and a check such as a card number's check digit. For less regular forms, generous
patterns propose spans, which may overlap; gradient-boosted trees judge each by its
format and the words around it, and a threshold per kind, set on held-out examples,
decides. Base spans always stay.
"""

from __future__ import annotations

import random
import re
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# The look-behinds and possessive quantifiers change no match; they keep the search
# linear on long runs of letters or digits. \G lets a match begin where the last ended.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

CANDIDATE_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\.|\[\.\]) ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,3}[0-9]{2,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9+(])\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,4}(?![0-9])",
}

_CONTEXT_WORDS = {
    "phone": "phone|tel|telefon|mobile|cell|call|fax|whatsapp",
    "email": "mail|contact|write to|reach",
    "card": "card|visa|credit|debit|payment",
    "ip": r"\bip\b|host|server|login|address",
    "number": r"order|invoice|\bref|isbn|serial|part|version|page|section|table",
}

# Formats of made-up examples: # is a digit, w a word, t a top-level domain, o a number up to 255, y a year, d two digits
# of a date and n a small number. The weight is how surely the form alone is personal data (2 sure, 1 with a fitting
# context, 0 never). Formats of the first table train the trees, those of the second set the thresholds.
_TRAINING_FORMATS = (
    ("email", "{w}.{w}(at){w}.{t}", 2), ("email", "{w} [at] {w} [dot] {t}", 2), ("email", "{w}@ {w}.{t}", 2), ("email", "{w}## [at] {w}-{w}.{t}", 2),
    ("email", "# @ #.##", 0), ("email", "#@#.##", 0), ("email", "##@ #.#", 0), ("email", "{w} @ ##.##", 0),
    ("ip", "{o}.{o}.{o}. {o}", 1), ("ip", "{o}[.]{o}[.]{o}[.]{o}", 2), ("ip", "{o} . {o} . {o} . {o}", 1),
    ("ip", "{n}. {n}. {n}. {n}", 0), ("ip", "9##.8##.7##.6##", 0), ("ip", "{n} .{n} .{n} .{n}", 0),
    ("card", "4###.####.####.####", 1), ("card", "5###/####/####/####", 1), ("card", "4###_####_####_####", 1),
    ("card", "bad:4###############", 0), ("card", "bad:####.####.####.####", 0), ("card", "{y} {y} {y} {y}", 0), ("card", "{y}.{y}.{y}.{y}", 0), ("card", "{y}_{y}_{y}_{y}", 0),
    ("card", "{y}{d}{d} ######", 0),
    ("phone", "(0##) ###-####", 1), ("phone", "0##-###-####", 1), ("phone", "0## ### ####", 1), ("phone", "0##.###.####", 1),
    ("phone", "{y}-{y}-{y}", 0), ("phone", "{d}-{d}-{y}", 0), ("phone", "{d} {d} {d} {d}", 0), ("phone", "{y} {y} {y} {y}", 0), ("phone", "{n}00 {n}00 {n}00", 0),
)
_THRESHOLD_FORMATS = (
    ("email", "{w}_{w} (at) {w}.{t}", 2), ("email", "{w}[at]{w}(dot){t}", 2), ("email", "{w} @ {w}.{t}", 2), ("email", "### @ ##.##", 0), ("email", "{w}@##.#", 0),
    ("ip", "{o} [.] {o} [.] {o} [.] {o}", 2), ("ip", "{o}. {o}. {o}. {o}", 1), ("ip", "{n} . {n}. {n} .{n}", 0), ("ip", "4##.5##.{o}.{o}", 0),
    ("card", "5### - #### - #### - ####", 1), ("card", "4###. ####. ####. ####", 1), ("card", "bad:5###/####/####/####", 0), ("card", "{y}/{y}/{y}/{y}", 0),
    ("phone", "0##/###/####", 1), ("phone", "(0##) ### ## ##", 1), ("phone", "{y}-{d}-{d}", 0), ("phone", "{d}/{d}/{y}", 0), ("phone", "{y}/{y}/{y}", 0),
)
EXAMPLES_PER_FORMAT = 20

# What stands before a value: the context adds or takes one. The last column marks those that go with the second table.
_CONTEXTS = (
    ("phone", "call me on ", 1, False), ("phone", "Phone: ", 1, False), ("phone", "tel. ", 1, False), ("phone", "my mobile is ", 1, True),
    ("email", "mail me: ", 1, False), ("email", "contact ", 1, False), ("email", "write to ", 1, False), ("email", "reach us under ", 1, True),
    ("card", "my card ", 1, False), ("card", "Visa ", 1, False), ("card", "credit card: ", 1, False), ("card", "payment by ", 1, True),
    ("ip", "login from ", 1, False), ("ip", "server ", 1, False), ("ip", "IP: ", 1, False), ("ip", "host ", 1, True),
    ("", "and then ", 0, False), ("", "", 0, False), ("", "of the ", 0, False), ("", "with ", 0, False), ("", "the values ", 0, True), ("", "in ", 0, True),
    ("", "order ", -1, False), ("", "invoice no. ", -1, False), ("", "ISBN ", -1, False), ("", "see section ", -1, False), ("", "part ", -1, True), ("", "table ", -1, True),
)

_FEATURES = (
    *(f"is_{kind}" for kind in KINDS), *(f"near_{name}" for name in _CONTEXT_WORDS),
    "length", "digits", "marks", "spaces", "letters", "check_digit", "octets", "years", "top_name", "joined",
)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as an array of (start, end, value), in code points."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value"))
        return F.when(part["hit"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
        )

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(parts, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of exact form as an array of (start, kind, end), by start, then kind; ``kind`` counts in ``KINDS``."""
    found = [
        F.transform(
            F.filter(matches(text, BASE_PATTERNS[kind]), lambda m: _valid(kind, m["value"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(place).alias("kind"), m["end"].alias("end")),
        )
        for place, kind in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*found))


def candidate_spans(text: Column) -> Column:
    """Proposed spans as an array of (start, kind, end, value, before): any kind, also overlapping."""
    found = [
        F.transform(
            matches(text, CANDIDATE_PATTERNS[kind]),
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(place).alias("kind"), m["end"].alias("end"), m["value"].alias("value"),
                F.substring(text, F.greatest(m["start"] - 23, F.lit(1)), F.least(m["start"], F.lit(24))).alias("before"),
            ),
        )
        for place, kind in enumerate(KINDS)
    ]
    return F.concat(*found)


def _features(kind: Column, value: Column, before: Column) -> dict[str, Column]:
    """Format and context of a span; all 0 without one."""
    count = lambda chars: F.length(value) - F.length(F.regexp_replace(value, chars, ""))
    found = {f"is_{name}": kind == place for place, name in enumerate(KINDS)}
    found |= {f"near_{name}": F.lower(before).rlike(words) for name, words in _CONTEXT_WORDS.items()}
    found |= {
        "length": F.length(value),
        "digits": count("[0-9]"),
        "marks": count("[^0-9A-Za-z ]"),
        "spaces": count(" "),
        "letters": count("[A-Za-z]"),
        "check_digit": F.call_function("luhn_check", _digits(value)),
        "octets": F.regexp_replace(value, r"[^0-9.]", "").rlike(r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        "years": value.rlike(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:$|[^0-9])"),
        "top_name": value.rlike(r"[A-Za-z]{2,}$"),
        "joined": before.rlike(r"[0-9A-Za-z][./_-]?$"),
    }
    return {name: F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in found.items()}


def made_up_value(form: str, rng: random.Random) -> str:
    """A value of a format; of card numbers with separators the check digit is right, after ``bad:`` wrong."""
    parts = {
        "w": lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))),
        "t": lambda: rng.choice(["example", "test", "com", "org", "net", "de"]),
        "o": lambda: str(rng.randint(10, 255)),
        "y": lambda: str(rng.randint(1950, 2029)),
        "d": lambda: f"{rng.randint(1, 12):02}",
        "n": lambda: str(rng.randint(1, 9)),
    }
    bad, form = form.startswith("bad:"), form.removeprefix("bad:")
    text = re.sub(r"\{(.)\}", lambda m: parts[m[1]](), form)
    text = re.sub("#", lambda _: str(rng.randint(0, 9)), text)
    if form.count("#") < 14:
        return text
    digits = [int(c) for c in text if c.isdigit()]
    rest = sum(sum(divmod(2 * x, 10)) if n % 2 == 0 else x for n, x in enumerate(reversed(digits[:-1])))
    return text[:-1] + str((bad - rest) % 10)


def labelled_spans(spark: SparkSession) -> DataFrame:
    """Made-up labelled spans: kind, value, before, label, held_out.

    The held-out ones have formats and contexts that the others don't have.
    """
    rng = random.Random(1)
    rows = [
        (KINDS.index(kind), made_up_value(form, rng), before, float(weight > 0 and weight + adds >= 2), held_out)
        for held_out, formats in ((False, _TRAINING_FORMATS), (True, _THRESHOLD_FORMATS))
        for kind, form, weight in formats
        for of, before, adds, apart in _CONTEXTS
        if apart == held_out and of in ("", kind)
        for _ in range(EXAMPLES_PER_FORMAT)
    ]
    return spark.createDataFrame(rows, "kind int, value string, before string, label double, held_out boolean")


def train_span_model(labelled: DataFrame, precision: float = 0.95) -> tuple[PipelineModel, list[float]]:
    """Boosted trees over labelled spans, and each kind's threshold.

    A threshold is the lowest score at which the held-out spans of the kind reach
    the precision; a kind that never does adds no spans. The table should have at
    most some ten thousand rows.
    """
    rows = labelled.select("kind", "label", "held_out", *(c.alias(n) for n, c in _features(F.col("kind"), F.col("value"), F.col("before")).items()))
    rows = rows.coalesce(1).cache()
    steps = [VectorAssembler(inputCols=list(_FEATURES), outputCol="features"), GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1)]
    model = Pipeline(stages=steps).fit(rows.where("NOT held_out"))
    scored = model.transform(rows.where("held_out")).select("kind", "label", vector_to_array("probability")[1].alias("score")).collect()
    rows.unpersist()
    thresholds = []
    for kind in range(len(KINDS)):
        own = sorted(((r.score, r.label) for r in scored if r.kind == kind), reverse=True)
        fits = [s for s, _ in own if s >= 0.5 and sum(y for t, y in own if t >= s) >= precision * sum(t >= s for t, _ in own)]
        thresholds.append(min(fits, default=2.0))
    return model, thresholds


def find_personal_data(documents: DataFrame, model: PipelineModel, thresholds: list[float]) -> DataFrame:
    """One row per document: doc_id, base and spans, both arrays of (start, kind, end) by start, then kind.

    ``spans`` holds the base spans and what the model adds beside them; of added
    spans that overlap, the surest stays. Positions count code points from 0, the
    end is exclusive. Null and empty texts have no spans. Rows with the same id stay
    apart; other columns are ignored.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", base_spans(F.col("text")).alias("base"), candidate_spans(F.col("text")).alias("proposed"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    # The base spans travel with a document's first proposal only.
    rows = rows.select("row", "doc_id", "base", F.posexplode_outer("proposed").alias("place", "span"))
    rows = rows.withColumn("base", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("base")))
    scored = model.transform(rows.withColumns(_features(F.col("span.kind"), F.col("span.value"), F.col("span.before"))))
    score = vector_to_array("probability")[1]
    least = reduce(lambda other, k: F.when(F.col("span.kind") == k, thresholds[k]).otherwise(other), range(len(KINDS)), F.lit(2.0))
    added = F.when(score >= least, F.struct("span.start", "span.kind", "span.end", score.alias("score")))
    found = scored.select("row", "doc_id", "base", added.alias("added")).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("base", ignorenulls=True).alias("base"), F.collect_list("added").alias("added")
    )
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    surer = lambda a, b: (a["score"] > b["score"]) | ((a["score"] == b["score"]) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["kind"] < b["kind"]))))
    beside = F.filter("added", lambda a: ~F.exists("base", lambda b: overlap(a, b)))
    found = found.withColumn("added", beside)
    best = F.filter("added", lambda a: ~F.exists("added", lambda b: overlap(a, b) & surer(b, a)))
    plain = F.transform(best, lambda a: F.struct(a["start"].alias("start"), a["kind"].alias("kind"), a["end"].alias("end")))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", plain)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first one's."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(so_far: Column, span: Column) -> Column:
        between = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.when(span["start"] < so_far["at"], so_far).otherwise(
            F.struct(span["end"].alias("at"), F.concat(so_far["done"], between, names[span["kind"]]).alias("done"))
        )

    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
