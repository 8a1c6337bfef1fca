"""Mix documents from several sources to target weights.

Every source's words are counted first.  The sources then share the words of
the whole table by weight; none takes more than ``most`` times its own words,
and what it cannot take goes to the others, again by weight.  A source's
target over its words is its rate: each document is taken floor(rate) times,
plus one copy drawn with the fraction as its probability.  The draw hashes the
document's id with a seed, so that reruns agree; each source uses that one of a
few seeds whose draw comes nearest to its target, which matters for sources
with few or very long documents.

Documents without words count zero words and follow their source's rate; a
source without words gets no share.  A null source is a source of its own.
Repeated rows are drawn alike.  Everything is built from DataFrame functions;
only totals by source are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
_DRAWS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Targets and rates for a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  Sorted by
    how soon their limit is reached, a source is full if its limit is below its
    share of what the ones before it left.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = left / F.sum("weight").over(onward)
    shared = limited.withColumn("level", level)
    full = F.col("limit") / F.col("weight") < F.col("level")
    common = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return (shared.withColumn("target", target)
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most)))
                    .otherwise(0.0).alias("rate")))


def _copies(key: Column, rate: Column, seed: Column) -> Column:
    return (F.floor(rate) + F.when(_draw(key, seed) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mixing_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """One row per source, from a table of ``doc_id``, ``source`` and ``size``: size, target, rate and seed."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _stored(source_targets(totals, weights, most), "mixing-targets")
    drawn = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    taken = [F.sum(F.col("d.size") * _copies(F.col("d.doc_id"), F.col("t.rate"), F.lit(seed))).alias(f"taken_{seed}")
             for seed in range(_DRAWS)]
    results = drawn.groupBy("t.source", "t.source_size", "t.target", "t.rate").agg(*taken)
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")), F.lit(seed).alias("seed"))
                                    for seed in range(_DRAWS))))
    return _stored(results.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")),
                   "mixing-rates")


def document_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every row, counted once and stored."""
    return _stored(docs.select(docs[id_column].alias("doc_id"), docs[source_column].alias("source"),
                               word_count(docs[text_column]).alias("size")), "mixing-sizes")


def copies_taken(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """How often each row of ``sizes`` is taken, with its source's figures."""
    return (sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
            .select("d.doc_id", "d.size", "r.source_size", "r.target",
                    _copies(F.col("d.doc_id"), F.col("r.rate"), F.col("r.seed")).alias("copies")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken, with their columns."""
    rates = mixing_rates(document_sizes(docs, id_column, text_column, source_column), weights, most)
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"))
    kept = rows.join(rates, F.col(f"row.{source_column}").eqNullSafe(rates["source"]))
    copies = _copies(F.col(f"row.{id_column}"), F.col("rate"), F.col("seed"))
    return (kept.select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
            .select("row.*"))
