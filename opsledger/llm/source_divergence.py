"""How far the wording of each source departs from its language's other sources.

A term is a run of letters.  Shares of terms are whole numbers of billionths, smoothed by
two occurrences, and two shares p and q differ by floor((p - q)^2 / (p + q)).

A share depends on a count alone.  So terms are grouped into cells of equal counts, the
difference is computed once for each cell, and the cells of a source are ranked by how many
terms stand before them.  Only the terms of the leading cells are looked up again.  Sources
are compared through the counts of terms that they share; terms that one of them lacks
follow from how often each count occurs in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.batches import text_slices, texts
from opsledger.session import stored

BILLION = 1_000_000_000
#: Lower-cases A-Z and puts a blank for every other ASCII character but a-z.
TERM_BYTES = bytes(i | 32 if 65 <= i <= 90 else i if i > 127 or 97 <= i <= 122 else 32 for i in range(256))
GROUP = ["lang", "source"]


def _words(given: pa.StringArray) -> pa.ListArray:
    """The terms of each text; a text that begins or ends with other characters has an empty one there."""
    whole = pa.concat_arrays([given])  # own buffers, so that a slice is not translated with all its batch
    offsets = np.frombuffer(whole.buffers()[1], np.int32)[whole.offset:whole.offset + len(whole) + 1]
    data = (whole.buffers()[2] or pa.py_buffer(b""))[int(offsets[0]):int(offsets[-1])].to_pybytes().translate(TERM_BYTES)
    moved = pa.py_buffer((offsets - offsets[0]).astype(np.int32))
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(whole), moved, pa.py_buffer(data)))


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each source, and how many of its documents hold it: lang, source, term, n, docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=8 << 20):
            split = _words(texts(batch))
            words = split.flatten().dictionary_encode()
            if not len(words):
                continue
            sources = pa.StructArray.from_arrays([batch.column(c) for c in GROUP], GROUP)
            names: dict[tuple, int] = {}
            group = np.array([names.setdefault((x["lang"], x["source"]), len(names)) for x in sources.to_pylist()])
            doc = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
            size = len(words.dictionary)
            once, n = np.unique(doc * size + words.indices.to_numpy(), return_counts=True)
            cell, back = np.unique(group[once // size] * size + once % size, return_inverse=True)
            term = words.dictionary.take(pa.array(cell % size))
            named = list(names)
            held = pa.record_batch([pa.array([x[i] for x in named], pa.string()).take(pa.array(cell // size)) for i in (0, 1)]
                                   + [term, pa.array(np.bincount(back, n).astype(np.int64)), pa.array(np.bincount(back))],
                                   names=[*GROUP, "term", "n", "docs"])
            yield held.filter(pc.not_equal(term, ""))

    parts = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, size: str) -> Column:
    """Smoothed share of a count in billionths; ``size`` is the sum of all counts plus two for each term.

    Counts of a very large corpus times a billion do not fit in a long, so decimals are divided.
    """
    return F.expr(f"1 + ({BILLION} * cast({count} + 2 as decimal(20,0))) div cast({size} as decimal(20,0))")


def difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Every source of every language with its and the language's size, its share of a term it lacks, and the terms."""
    of_source = counts.groupBy(*GROUP).agg(F.sum("n").alias("n"))
    of_lang = (counts.groupBy("lang", "term").agg(F.first("total").alias("total"))
               .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("total")))
    sized = (docs.select(*GROUP).distinct().join(of_source, GROUP, "left").join(of_lang, "lang", "left")
             .select(*GROUP, F.coalesce("terms", F.lit(0)).alias("terms"), F.expr("coalesce(n, 0) + 2 * terms").alias("size"),
                     F.expr("total + 2 * terms").alias("lang_size")))
    return sized.withColumn("lacking", F.when(F.col("terms") > 0, share("0", "size")))


def leading_terms(counts: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """The terms that a source uses more than its language, up to ``ranks`` of them by difference."""
    cells = (counts.groupBy(*GROUP, "n", "total").agg(F.count("*").alias("terms")).join(groups.drop("terms"), GROUP)
             .withColumn("p", share("n", "size")).withColumn("q", share("total", "lang_size")).where("p > q")
             .withColumn("value", difference("p", "q")))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    # Each value has a term at least, so no later one than this can hold a leading rank.
    values = (cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= ranks))
    before = F.coalesce(F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < ranks).select(*GROUP, "value", "before")
    leading = cells.join(values, [*GROUP, "value"]).select(*GROUP, "n", "total", "value", "before")
    by_term = Window.partitionBy(*GROUP, "value").orderBy("term")
    return (counts.join(leading, [*GROUP, "n", "total"]).withColumn("place", F.row_number().over(by_term))
            .where(F.col("place") <= ranks).withColumn("rank", F.col("before") + F.col("place")).where(F.col("rank") <= ranks)
            .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", F.col("rank").cast("int")))


def source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two sources of a language with their difference summed over its terms.

    The sum starts as if both sources lacked every term.  Then the terms of each source
    are corrected by the cells of its own counts, and those of both by their common cells.
    """
    a = groups.select("lang", F.col("source").alias("a"), F.col("size").alias("a_size"), F.col("lacking").alias("a0"), "terms")
    b = groups.select("lang", F.col("source").alias("b"), F.col("size").alias("b_size"), F.col("lacking").alias("b0"))
    none = a.join(b, "lang").where("a < b").select(
        "lang", "a", "b", F.coalesce(F.col("terms") * difference("a0", "b0"), F.lit(0)).alias("value"))

    own = counts.groupBy("lang", F.col("source").alias("a"), "n").agg(F.count("*").alias("m")).join(a, ["lang", "a"])
    own = own.withColumn("p", share("n", "a_size")).join(b, "lang").where("a != b")
    one = own.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                     (F.col("m") * (difference("p", "b0") - difference("a0", "b0"))).alias("value"))

    # Terms with the same count in every source are one row from here on.
    held = (counts.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("held"))
            .groupBy("lang", "held").agg(F.count("*").alias("m")))
    common = (held.select("lang", "m", "held", F.posexplode("held").alias("place", "first"))
              .select("lang", "m", "first", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("second"))
              .groupBy("lang", F.col("first.source").alias("a"), F.col("second.source").alias("b"),
                       F.col("first.n").alias("a_n"), F.col("second.n").alias("b_n")).agg(F.sum("m").alias("m"))
              .join(a, ["lang", "a"]).join(b, ["lang", "b"])
              .withColumn("p", share("a_n", "a_size")).withColumn("q", share("b_n", "b_size")))
    both = common.select("lang", "a", "b", (F.col("m") * (difference("p", "q") - difference("p", "b0") - difference("a0", "q")
                                                          + difference("a0", "b0"))).alias("value"))
    total = none.unionByName(one).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    directions = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                         F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (total.select("lang", "value", F.inline(directions)).withColumn("rank", F.row_number().over(ranked))
            .select(*GROUP, F.lit("pair").alias("part"), "item", "value", "rank"))


def audit(docs: DataFrame, min_docs: int = 10, ranks: int = 10) -> DataFrame:
    """Compare the wording of every source with its language and with each other source of it.

    ``docs`` needs ``text``, ``lang`` and ``source``, where null counts as empty; other
    columns are ignored and every row is a document of its own.  Only terms in at least
    ``min_docs`` documents of a language count.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the item is another
    source and the value their difference over all terms, 0 without any.  In part ``term`` it
    is one of the up to ``ranks`` terms with the largest difference that the source uses more
    than its language does.  Equal values are ranked by item.  No rows in, no rows out.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = stored(count_terms(docs), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    groups = stored(_groups(docs, counts), "source-sizes")
    return source_pairs(counts, groups).unionByName(leading_terms(counts, groups, ranks))
