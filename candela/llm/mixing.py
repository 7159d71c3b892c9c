"""Mix sources to target weights by copying documents a whole number of times.

A source's target over its size is the copies that each of its documents should
have.  The whole part is given to all; the fraction is a probability that
pivotal rounding turns into 0 or 1.  Two documents at a time trade words until
one of them is settled, at odds that keep every document's expected copies.
The words in a group stay the same but for the last, smallest document.  Groups
of about a thousand documents are rounded side by side, and what each leaves
over meets in the next level of a reduction tree.

Documents without words are never copied.  Rows that agree in id, source and
size are decided as one.  A null source is a source of its own.  Reruns agree,
whatever the number of tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.storage import stored

GROUP = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict, weights: dict, total: float, most: float = 2.0) -> dict:
    """Share ``total`` by weight.  No source gets more than ``most`` times its size;
    what it can't take is shared among the others, as long as they have room."""
    fixed: dict = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        weight = sum(weights[s] for s in free)
        rest = max(0.0, total - sum(fixed.values()))
        full = {s: most * sizes[s] for s in free if rest * weights[s] >= most * sizes[s] * weight}
        if not full:
            return fixed | {s: rest * weights[s] / weight for s in free}
        fixed |= full


def settle(size: np.ndarray, share: np.ndarray, seed: int) -> np.ndarray:
    """Round the shares of one group; at most one of them stays fractional."""
    out, draw, held = share.copy(), np.random.default_rng(seed).random(len(size)), None
    for k in np.flatnonzero((share > 0) & (share < 1)).tolist():
        if held is None:
            held = k
            continue
        p, q, a, b = out[held], out[k], size[held], size[k]
        up, down = min(1 - p, b * q / a), min(p, b * (1 - q) / a)
        step = up if draw[k] * (up + down) < down else -down
        out[held], out[k] = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p + step, q - step * a / b))
        held = next((j for j in (held, k) if 0 < out[j] < 1), None)
    return out


def mix_sources(docs: DataFrame, weights: dict, total_percent: float = 150, most: float = 2.0, seed: int = 0,
                doc_id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both of the row's source) and ``copies``.

    ``weights`` names every source, so it and the sources' sizes fit the driver.
    """
    spark = docs.sparkSession
    units = stored(docs.groupBy(F.col(doc_id).alias("id"), F.col(source).alias("source"), F.col(size).cast("bigint").alias("size"))
                   .agg(F.count("*").alias("rows")), "mix-units")
    held = {r.source: (r.words or 0, r.units) for r in units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("words"), F.count("*").alias("units")).collect()}
    sizes = {s: words for s, (words, _) in held.items()}
    targets = source_targets(sizes, weights, sum(sizes.values()) * total_percent / 100, most)
    table = spark.createDataFrame(
        [(s, sizes[s], float(targets[s]), float(targets[s] / sizes[s]) if sizes[s] else 0.0, -(-held[s][1] // GROUP)) for s in sizes],
        "source string, source_size bigint, target double, ratio double, groups bigint")

    def settle_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "id", "size"], ascending=False, na_position="last", ignore_index=True)
        rows["share"] = settle(rows.words.to_numpy(np.float64), rows.share.to_numpy(), int(rows.seed[0]) & (2 ** 63 - 1))
        return rows

    level = (units.join(table, units.source.eqNullSafe(table.source)).drop(table.source)
             .select("id", "source", "size", (F.col("size") * F.col("rows")).alias("words"), F.floor("ratio").alias("whole"),
                     F.when(F.col("size") > 0, F.col("ratio") - F.floor("ratio")).otherwise(0.0).alias("share"),
                     F.pmod(F.xxhash64(F.lit(seed), "id", "size"), "groups").alias("part")))
    parts, depth, most_groups = [], 0, max((-(-n // GROUP) for _, n in held.values()), default=0)
    while True:
        level = level.withColumn("seed", F.xxhash64(F.lit(seed + depth), "source", "part"))
        level = stored(level.groupBy("source", "part").applyInPandas(settle_group, level.schema), "mix-level")
        whole = F.col("share").isin(0.0, 1.0)
        if most_groups <= 1:
            last = F.pmod("seed", F.lit(1 << 30)) / (1 << 30) < F.col("share")
            parts.append(level.withColumn("share", F.when(whole, F.col("share")).otherwise(last.cast("double"))))
            break
        parts.append(level.where(whole))
        level = level.where(~whole).withColumn("part", F.floor(F.col("part") / GROUP)).drop("seed")
        depth, most_groups = depth + 1, -(-most_groups // GROUP)
    decided = parts[0]
    for part in parts[1:]:
        decided = decided.union(part)
    decided = decided.select(F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
                             F.when(F.col("size") > 0, F.col("whole") + F.col("share")).otherwise(0).cast("bigint").alias("copies"))
    table = table.select(F.col("source").alias("_of"), "source_size", "target")
    docs = docs.drop("copies", "source_size", "target")
    return (docs.join(decided, docs[doc_id].eqNullSafe(decided._id) & docs[source].eqNullSafe(decided._source)
                      & docs[size].eqNullSafe(decided._size)).join(table, F.col("_source").eqNullSafe(F.col("_of")))
            .drop("_id", "_source", "_size", "_of"))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> dict:
    """Weights dealt to the sources in code point order, repeating; null comes last."""
    found = [r[0] for r in docs.select(source).distinct().collect()]
    ordered = sorted(s for s in found if s is not None) + [s for s in found if s is None]
    return {s: weights[k % len(weights)] for k, s in enumerate(ordered)}
