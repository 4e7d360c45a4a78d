"""Find secrets with a ledger of scanned texts.

Every version of every document is addressed by the hash of its content.  The ledger
says which contents were scanned by which version of the rules, and what was found.
A run scans only contents that are new to the current rules, adds them to the ledger,
and joins the findings back to all documents with that content.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge.llm.staging import salted_join

RULES_VERSION = "1"
# Kind, pattern, the group whose length counts, and its least length.  For keys and
# hexadecimal runs the pattern itself demands the length: a run is matched whole or not at all.
RULES = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Texts without a match of any pattern have no secrets.
_ANY = "|".join(f"(?:{pattern})" for _, pattern, *_ in RULES)
_SPANS = "array<struct<start: long, kind: int, end: long>>"
_LEDGER = f"blob string, rules string, spans {_SPANS}"


def create_ledger(spark: SparkSession, path: str) -> None:
    """Start an empty ledger in a new folder."""
    spark.createDataFrame([], _LEDGER).write.parquet(path)


def _matches(text: Column, kind: int) -> Column:
    """For each match: its kind, the characters before it since the last one, and its length."""
    _, pattern, group, least = RULES[kind]
    sizes = lambda values: F.transform(values, F.char_length)
    gaps = sizes(F.split(text, pattern, -1))
    lengths = sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    counted = sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))) if group else lengths
    return F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(lengths)).alias("gap"), lengths.alias("size"), counted.alias("counted")),
                       lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("at"), m["gap"].alias("gap"), m["size"].alias("size"),
                                             (m["counted"] >= least).alias("valid")))


def _spans(matches: DataFrame) -> DataFrame:
    """Spans of each blob from rows (blob, m), where m is a match or NULL.

    A span's place follows from the lengths of all matches and gaps before it."""
    end = "SUM(m.gap + m.size) OVER (PARTITION BY blob, m.kind ORDER BY m.at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), F.col("m.kind").alias("kind"), "end")
    return (matches.select("blob", "m", F.expr(end).alias("end")).groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.when(F.col("m.valid"), span))).cast(_SPANS).alias("spans")))


def _versions(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("_lexforge_text", F.coalesce(F.col(text_col), F.lit(""))).withColumn("_lexforge_blob", F.sha2("_lexforge_text", 256))


def update_ledger(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Scan the contents of ``docs`` that are new to the current rules.

    Of each content the hash is shuffled, and the text only where some pattern matches.
    Returns the ledger's contents that have secrets, as ``blob, spans``."""
    spark = docs.sparkSession
    read = lambda: spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION)
    versions = _versions(docs, text_col).select(F.col("_lexforge_blob").alias("blob"), F.col("_lexforge_text").alias("text"))
    unseen = (versions.join(read().select("blob"), "blob", "left_anti")
              .select("blob", F.when(F.col("text").rlike(_ANY), F.col("text")).alias("text")).dropDuplicates(["blob"]))
    # A content without secrets is in the ledger too, with no spans.
    unseen.select("blob", F.explode_outer(F.concat(*[_matches(F.col("text"), k) for k in range(len(RULES))])).alias("m")).transform(
        _spans).select("blob", F.lit(RULES_VERSION).alias("rules"), "spans").write.mode("append").option(
        "compression", "zstd").parquet(ledger)
    return read().where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))


def scan_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document version, scanning only what ``ledger`` does not hold.

    ``ledger`` is a folder made by ``create_ledger``; new contents are added to it.
    Returns one row per input row: ``doc_id``, ``blob`` (SHA-256 of the text) and ``spans``,
    an array of start, kind (place in ``RULES``) and end in characters, by start, then kind.
    A NULL text counts as empty.  Other columns are ignored; an empty table gives an empty
    result."""
    paths = _versions(docs, text_col).select(F.col(id_col).alias("doc_id"), F.col("_lexforge_blob").alias("blob"))
    return (salted_join(paths, update_ledger(docs, ledger, text_col), ["blob"], F.col("doc_id"), "left")
            .select("doc_id", "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")))


def redact_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs``, with ``mark`` in place of each secret in the text.

    Rows without a match of any pattern stay where they are; only the others are joined
    with the findings.  A NULL text stays NULL; an empty table gives an empty result."""
    found = update_ledger(docs, ledger, text_col).select(F.col("blob").alias("_lexforge_blob"), F.col("spans").alias("_lexforge_spans"))
    text = F.col(text_col)
    part = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

    def add(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["end"], F.concat(part(done["end"], span["start"]), F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["text"], gap).alias("text"), F.greatest(done["end"], span["end"]).alias("end"))

    redacted = F.aggregate("_lexforge_spans", start, add, lambda done: F.concat(done["text"], part(done["end"], F.char_length(text).cast("long"))))
    matching = F.coalesce(text.rlike(_ANY), F.lit(False))
    joined = salted_join(_versions(docs.where(matching), text_col), found, ["_lexforge_blob"], F.col(id_col), "left")
    return joined.select(*[F.when(F.col("_lexforge_spans").isNull(), text).otherwise(redacted).alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in docs.columns]).union(docs.where(~matching))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    number = [k for k, *_ in RULES].index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")
