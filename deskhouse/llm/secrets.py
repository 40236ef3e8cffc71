"""Secret scans: fixed patterns, and character Markov models for what they miss.

Two first-order Markov models describe random strings and ordinary identifiers.
A long token is a secret if the sum of the log-likelihood ratios of its
character pairs speaks for the random model. Both are trained from labelled
tokens. Everything runs as SQL functions; the models are a constant table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.llm.columns import beside_others

#: Patterns by kind. A match counts if the named group is at least so long.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": (ASSIGN, 2, 12), "access": ("AKIA[A-Z0-9]{14,}", 0, 18), "hex": ("[0-9a-f]{16,}", 0, 16)}
#: Tokens that the models judge.
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: A token is a secret when random strings explain it so many times better (natural logarithm).
LEAST_RATIO = 18.0
#: Labelled tokens of each kind to train on, about, and the documents that ordinary words come from.
TRAINING_TOKENS, TRAINING_DOCUMENTS = 20_000, 500
#: Words of ordinary identifiers that the models always learn, whatever the documents hold.
IDENTIFIER_WORDS = """
    access account action active address agent alert amount archive array asset async audit author backup balance batch
    before begin binary block board body branch bridge browser buffer build bundle button cache callback cancel catalog
    category channel check child client cluster code column command comment commit company config connection contact
    container content context control copy count country create credit current customer cycle data database date debug
    default delete delivery detail device digest directory disk display document domain download driver edge editor email
    enable engine entry error event example execute export extension factory failure feature field file filter final
    folder format forward frame function gateway global graph group handler hash header health height history host hour
    image import index info input insert instance integer interface internal invoice item java job journal json junior
    kernel key keyboard label language layer layout length level library license limit link list local location lock log
    machine manager mapping market master matrix maximum member memory menu message method metric minimum mobile model
    module monitor month mount name namespace network node notice number object office offset operation option order
    organization output owner package page parameter parent partition password path pattern payment permission picture
    pipeline platform player plugin policy pool position power prefix price primary process product profile project
    property protocol proxy public python quality quantity query question queue quick random range rate reader record
    region register release remote report request reset resource response result return review role root route rule
    sample schedule schema scope screen script search second section security select sequence server service session
    setting shadow share size snapshot socket source space stage standard start state static status storage stream string
    style subject success summary support switch symbol system table target task team template test text theme thread
    ticket time title token topic total trace track transaction transfer trigger type unique unit update upload usage user
    utility value variable vector vendor version video view visible volume warehouse warning watch website week weight
    widget width window worker workflow wrapper write xml yaml year yellow zero zone zoom
""".split()
PLACEHOLDER = "[secret]"

SPANS = "array<struct<start:int,end:int,order:int,kind:string>>"


def find_spans(text: Column, pattern: str, kind: str, order: int, keep) -> Column:
    """Leftmost non-overlapping matches for which ``keep(match)`` holds, in code points, the end exclusive.

    Matches are put between two control characters, which no pattern matches
    and which are first replaced in the text, and positions are running sums
    of the lengths of the parts.
    """
    marked = F.regexp_replace(F.translate(text, "\u0001\u0002", "\u0003\u0003"), F.lit(pattern), F.lit("\u0001$0\u0002"))
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), F.lit(order).alias("order"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), F.when(
            state["inside"] & keep(part), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(F.split(marked, "[\u0001\u0002]", -1), start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def log_ratio(token: Column, model: list[float]) -> Column:
    """Sum of the log-likelihood ratios of a token's character pairs."""
    table, size = F.lit(model), len(ALPHABET)
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
    start = F.struct(F.lit(0.0).alias("total"), place(F.lit(1)).alias("last"))

    def step(state: Column, i: Column) -> Column:
        # The place of a character is looked up once and carried to the next pair.
        now = place(i)
        return F.struct((state["total"] + F.get(table, state["last"] * size + now)).alias("total"), now.alias("last"))

    return F.aggregate(F.sequence(F.lit(2), F.length(token)), start, step, lambda state: state["total"])


def labelled_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokens with ``random`` true or false, of which the models learn.

    Random strings are digests of numbers in hexadecimal, base64 and mixed
    writing. Ordinary identifiers are words, alone and joined as in code, paths
    and dates: a fixed list, and words from all over the texts of at most
    ``TRAINING_DOCUMENTS`` documents. A hash picks both, so that neither the
    order of the rows nor texts in other scripts matter.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    spark = docs.sparkSession
    drawn = spark.range(TRAINING_TOKENS).select(F.explode(F.array(
        F.substring(digest, 1, 32), F.upper(F.substring(digest, 1, 32)), F.substring(base64, 1, 40),
        F.substring(F.regexp_replace(base64, "[+/=]", ""), 1, 32))).alias("token"), F.lit(True).alias("random"))
    latin = docs.select(F.col(text_col).alias("text")).filter(F.col("text").rlike("[A-Za-z]{3}")) \
        .withColumn("key", F.xxhash64("text"))
    picked = latin.select("key").distinct().orderBy("key").limit(TRAINING_DOCUMENTS)
    words = F.filter(F.split("text", "[^A-Za-z]+"), lambda w: F.length(w).between(3, 30))
    # Copies of a text yield equal rows, which count once.
    found = latin.join(F.broadcast(picked), "key").select("key", F.posexplode(words).alias("pos", "word")).distinct() \
        .orderBy(F.xxhash64("key", "pos"), "key", "pos").limit(TRAINING_TOKENS).select("pos", "word")
    fixed = spark.range(1).select(F.posexplode(F.lit(IDENTIFIER_WORDS)).alias("pos", "word"))
    pairs = found.unionByName(fixed) \
        .select(F.col("word").alias("a"), F.lower("word").alias("b"), F.col("pos").cast("string").alias("n"))
    ordinary = pairs.select(F.explode(F.array(
        "a", F.concat("b", F.lit("_"), "b", F.lit("_"), "n"), F.concat("b", F.initcap("b"), "n"), F.upper("a"),
        F.concat(F.lit("/"), "b", F.lit("/"), "b", F.lit("-"), "b"), F.concat(F.lit("20"), "n", F.lit("-01-10-"), "n", "n"),
        F.lit("--------"), F.lit("========"), F.lit("________"), F.lit("1234567890"),
    )).alias("token"), F.lit(False).alias("random"))
    return drawn.unionByName(ordinary)


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, random over ordinary, from ``token`` and ``random``."""
    size, smooth = len(ALPHABET), 0.5
    place = lambda c: F.instr(F.lit(ALPHABET), c) - 1
    pairs = labelled.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("token") - 1, F.lit(1))),
        lambda i: F.substring("token", i, F.lit(2)))).alias("pair")).filter(F.length("pair") == 2)
    rows = pairs.groupBy("random", "pair").count() \
        .select("random", place(F.substring("pair", 1, 1)).alias("a"), place(F.substring("pair", 2, 1)).alias("b"), "count") \
        .filter("a >= 0 and b >= 0").collect()
    counts = {True: [smooth] * size ** 2, False: [smooth] * size ** 2}
    for row in rows:
        counts[row.random][row.a * size + row.b] += row["count"]
    ratio = []
    for a in range(size):
        own = {r: counts[r][a * size:(a + 1) * size] for r in counts}
        sums = {r: sum(v) for r, v in own.items()}
        ratio += [round(math.log(x / sums[True]) - math.log(y / sums[False]), 4) for x, y in zip(own[True], own[False])]
    return ratio


def scan_secrets(docs: DataFrame, model: list[float], text_col: str = "text") -> DataFrame:
    """Add ``secrets``, the spans found in the text, ordered by start.

    A span has ``start``, ``end`` (exclusive, in code points) and ``kind``:
    assign, access and hex for the patterns, random for tokens that only the
    models find. Such a token may overlap spans of patterns, but is left out if
    they cover all of it. Null and empty texts have no spans. All rows and columns are kept; an input column named ``secrets``
    is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_enough = lambda pattern, group, least: lambda match: F.length(
        F.regexp_extract(match, pattern, group) if group else match) >= least
    base = reduce(F.concat, [find_spans(text, p, kind, i, long_enough(p, group, least))
                             for i, (kind, (p, group, least)) in enumerate(PATTERNS.items())])
    random = find_spans(text, TOKEN, "random", len(PATTERNS), lambda token: log_ratio(token, model) >= LEAST_RATIO)
    # How far the patterns' spans, ordered by start, cover the token without a gap.
    covered = lambda span: F.aggregate("_base", span["start"], lambda at, b: F.when(
        b["start"] <= at, F.greatest(at, b["end"])).otherwise(at))
    free = lambda span: covered(span) < span["end"]
    return docs.withColumn("_base", F.array_sort(base)).withColumn("_random", random) \
        .withColumn("secrets", F.array_sort(F.concat("_base", F.filter("_random", free)))).drop("_base", "_random")


def redact_secrets(docs: DataFrame, model: list[float], text_col: str = "text") -> DataFrame:
    """Replace every secret in the texts by a placeholder; overlapping spans become one.

    All rows stay, repeated ones too, null and empty texts as they are, and all
    other columns, whatever their names.
    """
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        before = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(PLACEHOLDER))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
            state["text"], F.when(span["start"] >= state["at"], before).otherwise("")).alias("text"))

    clean = F.aggregate("secrets", start, step, lambda state: F.concat(
        state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return beside_others(docs, [text_col], lambda texts: scan_secrets(texts, model, text_col)
                         .withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan every document and describe its secrets by counts, a digest and a list."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(docs, train(labelled_tokens(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))
