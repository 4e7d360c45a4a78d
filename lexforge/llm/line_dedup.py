"""Remove boilerplate lines that are spread over many sites.

For each line's hash, HyperLogLog sketches of the sites it occurs on are merged by
aggregation.  Lines clearly over the threshold are boilerplate at once; lines so near to
it that the estimate could be wrong get an exact count.  The first occurrence of a
boilerplate line stays, so no text is lost from the corpus.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexforge.llm.staging import salted_join

MIN_SITES = 10
SKETCH_BITS = 12
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)  # five standard errors


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of ``lines`` (hash, site, place) on at least ``min_sites`` sites, with the first place."""
    spread = lines.groupBy("hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("place").alias("first"))
    low, high = min(min_sites * (1 - MARGIN), min_sites - 1), max(min_sites * (1 + MARGIN), min_sites + 1)
    near = spread.where(F.col("sites").between(low, high)).select("hash", "first")
    counted = (lines.select("hash", "site").where("site IS NOT NULL").distinct().join(near, "hash")
               .groupBy("hash").agg(F.count("*").alias("sites"), F.first("first").alias("first")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > high).select("hash", "first").unionByName(counted.select("hash", "first"))


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites, but for their first occurrence.

    Lines end at a newline and are compared without spaces at their ends; blank lines
    stay.  First is the smallest id, then the first line.  Returns all rows and columns
    of ``docs`` with the shortened text, and ``lines_removed``.  A NULL text stays NULL, a
    NULL site counts for nothing, and rows repeated with id and text are treated alike.
    An empty table gives an empty result."""
    split = F.split(F.col(text_col), "\n", -1)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    hashes = F.transform(split, lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
    lines = (docs.select(key.alias("doc"), F.col(site_col).cast("string").alias("site"), F.posexplode(hashes).alias("line", "hash"))
             .where("hash IS NOT NULL").withColumn("place", F.struct("doc", "line")))
    found = boilerplate_lines(lines.select("hash", "site", "place"), min_sites)
    drops = (salted_join(lines.select("hash", "place"), found, ["hash"], F.col("place"))
             .where(F.col("place") != F.col("first")).groupBy(F.col("place.doc").alias("_lexforge_drop_doc"))
             .agg(F.collect_set("place.line").alias("_lexforge_drop_lines")))
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_lexforge_drop_lines"))
    text = F.when(F.col("_lexforge_drop_lines").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n"))
    return (docs.withColumn("_lexforge_doc", key).join(drops, F.col("_lexforge_doc") == F.col("_lexforge_drop_doc"), "left")
            .select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                    F.coalesce(F.size("_lexforge_drop_lines"), F.lit(0)).alias("lines_removed")))
