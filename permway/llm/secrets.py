"""Secret scan with corpus-wide ownership of each value.

Patterns find candidate secrets. A value that is widely spread is an example
that people copy; any other looks live. So the operator counts, over the whole
corpus, how many sources and different texts hold each candidate value, and adds
a ``live`` or an ``example`` span for candidates that the plain patterns missed.
Copies of one text count once, so a document that is mirrored doesn't turn its
keys into examples. Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permway.session import new_work_root

#: Kinds of secrets in the order that breaks ties, with pattern, the group that holds the value, and its least length.
RULES = {
    "assign": (
        r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
        r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""",
        1, 12,
    ),
    "access": (r"(AKIA[A-Z0-9]++)", 1, 18),
    "hex": (r"([0-9a-f]{16,}+)", 1, 16),
    # Any other long run of letters and digits mixed, as keys of many services are.
    "live": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])([A-Za-z0-9+/_-]{20,}+)", 1, 20),
}
KINDS = tuple(RULES)
EXAMPLE = "example"
#: A candidate that more owners or more different texts hold than this is an example. A real key may
#: stand in several files of its owner and be quoted by a few others.
MOST_OWNERS = 3
MOST_TEXTS = 20


def _matches(text: Column, kind: str) -> Column:
    """Every match in a text: start, kind, end (code points) and the value's hash; short values are dropped.

    The pattern also takes in what lies between matches, so lengths add up to places.
    """
    pattern, group, least = RULES[kind]
    stepwise = rf"\G(?s:(.*?))({pattern})"
    gaps = F.regexp_extract_all(text, F.lit(stepwise), F.lit(1))
    hits = F.regexp_extract_all(text, F.lit(stepwise), F.lit(2))
    values = F.regexp_extract_all(text, F.lit(stepwise), F.lit(2 + group))
    place = KINDS.index(kind)
    found = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("at"),
            F.when(
                F.length(m["value"]) >= least,
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(m["gap"])).alias("start"),
                            F.lit(place).alias("kind"),
                            (done["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("end"),
                            F.sha2(m["value"].cast("binary"), 256).alias("value"),
                        )
                    ),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )["spans"]
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, (*KINDS, EXAMPLE)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = MOST_OWNERS, most_texts: int = MOST_TEXTS) -> DataFrame:
    """Spans of secrets in each text, one row per input row.

    ``rule_spans`` lists the plain patterns' spans and ``spans`` also the
    ``live`` and ``example`` ones: ``kind:start:end`` in code points, the end
    exclusive, by start and then kind. A value is an example if more than
    ``most_owners`` owners or more than ``most_texts`` different texts hold it;
    a text that several owners hold counts for one of them. ``n_copied`` counts
    the plain spans of such values. A null owner counts as one owner of its own.
    A null or empty text has no spans.

    The candidates are written to the shared work folder, so that texts are
    scanned once.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    folder = new_work_root(spark, "secrets")
    docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.xxhash64(text).alias("text"),
        F.array_sort(F.concat(*(_matches(text, kind) for kind in KINDS))).alias("found"),
    ).write.parquet(folder)
    # Equal rows share a key and get the same result each.
    scanned = spark.read.parquet(folder).withColumn("key", F.xxhash64("doc_id", "owner", "found"))
    candidates = scanned.select("key", "owner", "text", F.explode("found.value").alias("value")).distinct()
    # A value's texts and owners are counted in steps, so that a value all documents share stays small.
    spread = (
        candidates.groupBy("value", "text").agg(F.min("owner").alias("owner"))
        .groupBy("value", "owner").agg(F.count("*").alias("texts"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("texts").alias("texts"))
    )
    examples = spread.where((F.col("owners") > most_owners) | (F.col("texts") > most_texts)).select("value")
    copied = (
        candidates.select("key", "value").join(examples, "value")
        .groupBy("key").agg(F.collect_set("value").alias("copied"))
    )
    rows = (
        scanned.join(copied, "key", "left")
        .withColumn("copied", F.coalesce("copied", F.array().cast("array<string>")))
        .withColumn("plain", F.filter("found", lambda s: s["kind"] != KINDS.index("live")))
    )
    found = F.filter(
        "found",
        lambda s: (s["kind"] != KINDS.index("live"))
        | ~F.exists("plain", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"])),
    )
    is_example = lambda s: (s["kind"] == KINDS.index("live")) & F.array_contains("copied", s["value"])
    named = F.transform(found, lambda s: F.when(is_example(s), s.withField("kind", F.lit(len(KINDS)))).otherwise(s))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return rows.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "live"),
        F.size(F.filter("plain", lambda s: F.array_contains("copied", s["value"]))).cast("long").alias("n_copied"),
        _written(F.col("plain")).alias("rule_spans"),
        _written(named).alias("spans"),
    )
