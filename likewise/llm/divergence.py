"""How far the sources of a language differ in their use of words.

A source's share of a word depends only on how often the word occurs there, its count level.
What two sources differ by therefore follows from a joint table: how many words have one level
here and another there. All of these tables come from one matrix with a column for each source
and level, which holds one where a word has that level, multiplied by its transpose. Blocks of
words are multiplied on their own, in small tiles, and their tables add up.

Shares are whole numbers of billionths, so that results don't depend on the order of sums.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.llm.texts import slices, utf8, written

#: Runs of letters a-z and of anything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Different terms that a task counts before it passes the counts on.
COUNTED_TERMS = 500_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: uses of each term, and documents with it; A-Z count as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in uses.items():
                having = documents[lang, source]
                columns = [pa.array([x] * len(counts), pa.string()) for x in (lang, source)]
                columns += [pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()), pa.array([having[t] for t in counts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
            uses.clear()
            documents.clear()

        size = 0
        for batch in slices(batches):
            for lang, source, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), utf8(batch.column(0))):
                counts = uses[lang, source]
                size -= len(counts)
                terms = TERM.findall(text.lower())
                counts.update(terms)
                documents[lang, source].update(set(terms))
                size += len(counts)
            if size > COUNTED_TERMS:
                yield from passed_on()
                size = 0
        yield from passed_on()

    found = docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n bigint, documents bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def joint_levels(terms: DataFrame, block: int = 2048, tile: int = 1024) -> DataFrame:
    """``lang, a, b, level_a, level_b, terms``: how many terms have these counts in sources ``a`` and ``b`` (``a < b``).

    ``terms`` has a row ``lang, counts`` for each term, with a place in ``counts`` for each source of the language.
    ``block`` terms are multiplied at once, ``tile`` columns by as many. A cell may come in several rows, one for
    each block; they add up.
    """

    def product(lang: str, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        levels, places = zip(*(np.unique(column, return_inverse=True) for column in counts.T))
        source = np.repeat(np.arange(len(levels)), [*map(len, levels)])
        level = np.concatenate(levels)
        start = np.cumsum([0, *map(len, levels[:-1])])
        ones = np.zeros((len(counts), len(level)), np.float32)  # counts of terms in a block are exact in it
        ones[np.arange(len(counts))[:, None], np.column_stack(places) + start] = 1
        for i in range(0, len(level), tile):
            for j in range(i, len(level), tile):
                table = ones[:, i : i + tile].T @ ones[:, j : j + tile]
                a, b = np.nonzero(table)
                number = table[a, b].astype(np.int64)
                a, b = a + i, b + j
                once = source[a] < source[b]
                a, b, number = a[once], b[once], number[once]
                columns = [pa.array([lang] * len(a), pa.string()), *map(pa.array, (source[a], source[b], level[a], level[b], number))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "level_a", "level_b", "terms"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[list[int]]] = defaultdict(list)
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting[lang].append(counts)
                if len(waiting[lang]) == block:
                    yield from product(lang, np.array(waiting.pop(lang), np.int64))
        for lang, rows in waiting.items():
            yield from product(lang, np.array(rows, np.int64))

    return terms.select("lang", "counts").mapInArrow(run, "lang string, a bigint, b bigint, level_a bigint, level_b bigint, terms bigint")


def _share(count: Column, total: Column, kept: Column) -> Column:
    """Billionths of the uses that a term has, smoothed; in decimals, as the product may pass 64 bits."""
    return 1 + F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)"), (total + 2 * kept).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    Part ``pair`` ranks the other sources of the language by how far their use of all terms differs. Part ``term``
    ranks the ``top`` terms that the source uses more than the language as a whole does. Terms count that stand in
    ``least_documents`` documents of the language. Nulls read as empty; a source without such terms is compared as
    one that uses none; equal values rank by item. The number of sources of a language bounds the memory for a term.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    sources = docs.groupBy("lang").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    used = term_counts(docs).groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    counts = F.transform("sources", lambda s: F.coalesce(F.try_element_at("by_source", s), F.lit(0)))
    terms = written(used.where(F.col("documents") >= least_documents).join(sources, "lang").select("lang", "term", counts.alias("counts")))

    uses = terms.select("lang", F.posexplode("counts").alias("i", "n")).groupBy("lang", "i").agg(F.sum("n").alias("n"), F.count("*").alias("kept"))
    uses = uses.groupBy("lang").agg(F.first("kept").alias("kept"), F.transform(F.array_sort(F.collect_list(F.struct("i", "n"))), lambda x: x["n"]).alias("totals"))
    langs = written(sources.join(uses, "lang", "left"))

    total = lambda i: F.get("totals", F.col(i).cast("int"))
    priced = joint_levels(terms).join(langs, "lang").select(
        "lang", "a", "b", (F.col("terms") * _difference(*(_share(F.col(f"level_{i}"), total(i), F.col("kept")) for i in "ab"))).alias("value")
    )
    places = langs.select("lang", F.posexplode("sources").alias("a", "s"), F.size("sources").alias("size")).where("a + 1 < size")
    pairs = places.select("lang", "a", F.explode(F.sequence(F.col("a") + 1, F.col("size") - 1)).alias("b"), F.lit(0).cast("bigint").alias("value"))
    summed = priced.unionByName(pairs).groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).join(langs.select("lang", "sources"), "lang")
    named = [F.get("sources", F.col(i).cast("int")) for i in "ab"]
    ends = F.array(*(F.struct(x.alias("source"), y.alias("item")) for x, y in (named, named[::-1])))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    others = summed.select("lang", F.inline(ends), "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    whole = lambda c: F.aggregate(c, F.lit(0).cast("bigint"), lambda x, y: x + y)
    each = terms.join(langs, "lang").select(
        "lang", "term", "kept", _share(whole("counts"), whole("totals"), F.col("kept")).alias("q"), F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"), F.col("totals").alias("total")))
    )
    own = each.where("n > 0").withColumn("p", _share(F.col("n"), F.col("total"), F.col("kept"))).where("p > q")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    return others.unionByName(own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
