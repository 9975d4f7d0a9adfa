"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are ordered by a random
key made from their id and text, and taken in that order until the budget is spent; the
document at the cut gives only the words still missing.  A budget above the
source's own size repeats it: full epochs first, then the cut.

The order needs no sort of a whole source in one place.  Random keys are
spread evenly, so equal ranges of them (*slices*) hold about equally many
documents.  Running sums are taken within each slice, and the sums of the
slices before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.identity import identified
from ledgerloom.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per slice, about.
SLICE_ROWS = 5_000
#: What the mix says of each document.
MEASURES = ("size", "source_size", "target", "taken")


def source_targets(sources: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """Adds ``source_no``, ``target`` to (source, source_size).  Sources take
    ``weights`` in turn, by code point, NULL last, and share the size of all.
    No target exceeds ``most_epochs`` times its source's size; what that
    leaves over goes to the other sources by weight.

    A source is capped if its cap is below its share of what the sources with
    smaller caps for their weight leave over.  One row per source is ordered
    here, never a document."""
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", turn).withColumn("cap", F.col("source_size") * float(most_epochs))
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = ranked.withColumns({
        "size_left": F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)),
        "weight_left": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))})
    left = left.withColumn("capped", F.col("size_left") * F.col("weight") >= F.col("cap") * F.col("weight_left"))
    level = F.max(F.when(~F.col("capped"), F.col("size_left") / F.col("weight_left"))).over(everything)
    return left.withColumn("level", level).select(
        "source", "source_no", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3, seed: int = 0,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, source, ``size`` (words of the text),
    ``source_size``, ``target`` (words its source should give) and ``taken``
    (words that the mix takes from it, repeats counted).

    A source's ``taken`` adds up to its target, rounded to a word.  NULL is a
    source like any other; NULL and empty texts have size 0 and give nothing;
    repeated rows are separate documents.  The result depends only on the rows
    and ``seed``.  Other columns are not read.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint")
    key = F.xxhash64(F.col(id_column), F.col(text_column), F.lit(seed))
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), key.alias("key")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, most_epochs), "targets")
    keyed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    slice_bits = max(0, (sized.count() // SLICE_ROWS).bit_length())
    keyed = keyed.withColumns({"key": F.xxhash64("key"), "slice": F.pmod("key", F.lit(1 << slice_bits))})
    slices = keyed.groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = stored(slices.select("source_no", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset")), "slices")

    within = Window.partitionBy("source_no", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("upto", F.sum("size").over(within)).join(slices, ["source_no", "slice"])
    before = F.col("offset") + F.col("upto") - F.col("size")
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = budget - epochs * F.col("source_size") - before
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
                         taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **mix) -> DataFrame:
    """The documents that the mix takes words from, whole, with ``size``,
    ``source_size``, ``target`` and ``taken`` (see ``mix_sources``), which
    replace columns of these names.  Rows equal in id and text come back as one,
    with the words taken from all of them."""
    rows = identified(docs, id_column, text_column)
    source = f"c{docs.columns.index(source_column)}"
    shares = mix_sources(rows, id_column="row", source_column=source, text_column="text", **mix).groupBy("row").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum("taken").alias("taken"), F.count("*").alias("n"))
    shares = stored(shares.where("taken > 0").withColumnRenamed("row", "of"), "shares")
    if not shares.where("n > 1").isEmpty():
        rows = rows.dropDuplicates(["row"])
    named = {f"c{i}": name for i, name in enumerate(docs.columns) if name not in MEASURES}
    return rows.join(shares, F.col("row") == F.col("of")).select(*[F.col(c).alias(name) for c, name in named.items()], *MEASURES)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes from every document."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
