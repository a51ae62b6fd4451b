"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight, up to a limit of copies of
itself; what it can't take goes to the others. Within a source, documents are
expected as often as its share and their own preference say: 1.3 copies are one
certain whole copy and a chance of 0.3 of another. The further copies are drawn in Pareto order:
documents are ranked by random odds divided by the odds of their chance, and
taken in that order until the source has the words it should. So the size of the
sample is fixed though chances differ, and only the last document is taken in part.

The random numbers are hashes of doc_id, text and a seed, so reruns agree.

Defined cases: a null text has no words and is never taken; a null source is a
source; one without a weight gets nothing; equal rows are drawn one after
another; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.quantiles import join_on
from ledgerlens.llm.frames import add_columns, stored, table, without
from ledgerlens.llm.ranks import running_total
from ledgerlens.llm.words import chunks

SEED = 17
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"


def share_out(items: DataFrame, totals: DataFrame) -> DataFrame:
    """pool, level: what an item gets per unit of its weight, so that the items of each pool get its total.

    items has pool, weight and cap, the most that an item can get; totals has
    pool and total. The excess of full items goes to the others until no
    further item is full.
    """
    levels, full = totals.withColumn("level", F.lit(0.0)), -1
    while True:
        rows = join_on(items, levels, ["pool"])
        is_full = F.col("weight") * F.col("level") >= F.col("cap")
        sums = rows.groupBy("pool", "total", "level").agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, F.col("cap")).otherwise(0)).alias("given"),
            F.sum(F.when(is_full, 0).otherwise(F.col("weight"))).alias("open"),
        )
        level = F.when(F.col("open") > 0, (F.col("total") - F.col("given")) / F.col("open")).otherwise(F.col("level"))
        sums = stored(sums.select("pool", "total", F.greatest("level", level).alias("level"), "full"), "shares")
        now = sums.agg(F.sum("full")).first()[0] or 0
        levels = sums.drop("full")
        if now == full:
            return levels.drop("total")
        full = now


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float = SHARE, max_copies: int = MAX_COPIES, preference: Column | None = None, seed: int = SEED
) -> DataFrame:
    """docs without text, with size (in words), source_size, target (of its source) and taken, the words that the mix takes.

    docs needs doc_id, source and text; weights has source and weight. The mix
    has share times as many words as docs, if max_copies allows. preference is
    a positive number per document; without it all documents of a source have
    the same chance.
    """
    docs = without(docs, ["size", "source_size", "target", "taken"])
    others = F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("doc")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    preference = (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    docs = stored(docs.select(others, F.col("source").alias("pool"), size, preference, draw), "document-sizes")

    sources = docs.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = join_on(sources, weights.select(F.col("source").alias("pool"), "weight"), ["pool"], "left")
    cap = (max_copies * F.col("source_size")).cast("double").alias("cap")
    sources = stored(sources.select("pool", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"), cap), "source-sizes")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    pools = sources.select(F.lit(0).alias("pool"), "weight", "cap")
    level = share_out(pools, pools.select("pool", F.lit(total).alias("total")).distinct()).first()
    target = F.least("cap", F.col("weight") * F.lit(level["level"] if level else 0.0))
    sources = stored(sources.select("pool", "source_size", target.alias("target")), "source-targets")

    items = docs.select("pool", (F.col("preference") * F.col("size")).alias("weight"), (max_copies * F.col("size")).cast("double").alias("cap"))
    levels = join_on(sources, share_out(items, sources.select("pool", F.col("target").alias("total"))), ["pool"])
    docs = join_on(docs, levels, ["pool"])
    copies = F.least(F.lit(float(max_copies)), F.col("preference") * F.col("level"))
    docs = docs.withColumns({"whole": F.floor(copies), "chance": copies - F.floor(copies)})
    certain = docs.groupBy("pool").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))

    random = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = random / (1 - random) / (F.col("chance") / (1 - F.col("chance")))
    order = F.when(F.col("chance") > 0, odds).otherwise(F.lit(float("inf")))
    ranked = running_total(docs, F.col("pool"), [order, F.col("doc.doc_id"), F.col("draw")], F.col("size"))
    ranked = join_on(ranked, certain.withColumnRenamed("pool", "group"), ["group"])
    left = F.round("row.target").cast("long") - F.col("certain") - F.col("before")
    taken = F.col("row.whole") * F.col("row.size") + F.greatest(F.lit(0), F.least("row.size", left))
    return ranked.select("row.doc.*", "row.size", "row.source_size", "row.target", taken.cast("long").alias("taken"))


def write_copies(docs: DataFrame) -> DataFrame:
    """The mixed documents, one row per copy (copy counts from 0): docs has text, and size and taken of the plan.

    The last copy of a document ends after the last word that the mix takes.
    """
    docs = without(docs, ["copy"]).where("taken > 0")
    docs = docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        left = batch["taken"].to_numpy() - batch["copy"].to_numpy() * batch["size"].to_numpy()
        out = []
        for start, stop, words in chunks(batch["text"]):
            for i, n in enumerate(left[start:stop]):
                at, last = words.text_at[i], words.first[i] + n - 1
                end = words.end[last] if n < words.counts[i] else words.text_at[i + 1]
                out.append(np.ascontiguousarray(words.data[at:end]).tobytes().decode())
        return [pa.array(out, pa.string())]

    names = [F.col("cut_text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return add_columns(docs, "cut_text string", cut).select(*names)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that is half as large again as the documents.

    The sources, in the order of their names, weigh 5, 2, 1, 5, 2, 1 and so on.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    names = docs.select("source").distinct()
    ranked = running_total(names, F.lit(0), [F.col("source").isNull(), F.col("source")], F.lit(1))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("before") % len(WEIGHTS) + 1).cast("int"))
    mixed = plan_mix(docs, ranked.select("row.source", weight.alias("weight")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
