"""Turn a table of raw documents into packed training sequences.

The stages run in order over everything their predecessor kept: drop documents without
a recognisable language, drop exact copies, keep one of each group of near copies, and
pack what is left into sequences.  ``run`` writes each stage's result and reads it back
for the next, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import exact_dedup, language_id, packing, simhash
from opsledger.llm.batches import prepare_workers
from opsledger.llm.queries import PACK_END_ID, table, word_vocabulary
from opsledger.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Bits of a document's number for its place in its file.
ROW_BITS = 36
FILTER_BITS = 1 << 24


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document with a number of its own, since ids may be missing or repeated: its file and its place there.

    Only documents that are not read from files as they are get stored first.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    try:
        placed = docs.select(*place, F.struct("*").alias("document"))
    except AnalysisException:
        return _numbered(stored(docs, "documents"))
    names = sorted(row.file for row in placed.select("file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "number long, file string")
    return placed.join(F.broadcast(files), "file").select(
        (F.shiftleft("number", ROW_BITS) + F.col("place")).alias("row"), "document")


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("row").alias("doc_id"), "document.text")


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row is not among ``dropped``.

    A bit filter of fixed size is sent to every task.  Documents that it does not hit stay
    where they are; the others, nearly all of which go, are compared row by row.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(row), {FILTER_BITS}L) % 64 as int))")
    mask = dropped.groupBy(word).agg(F.bit_or(bit).alias("mask"))
    tested = numbered.select("*", word).join(F.broadcast(mask), "word", "left")
    hit = F.coalesce(F.col("mask").bitwiseAND(bit) != 0, F.lit(False))
    spared = tested.where(hit).join(dropped.hint("merge"), "row", "left_anti")
    return tested.where(~hit).select("document.*").unionByName(spared.select("document.*"))


def _one_of_each(numbered: DataFrame, members: DataFrame, choice: Column) -> DataFrame:
    """Documents in no group of ``members`` (row, group), and of each group the one whose row is its ``choice``."""
    ranked = members.join(numbered.select("row", "document.doc_id"), "row")
    ranked = stored(ranked, "members")
    kept = ranked.groupBy("group").agg(choice.alias("kept"), F.count("*").alias("n")).where("n > 1")
    return _without(numbered, stored(ranked.join(kept, "group").where("row != kept").select("row"), "dropped"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language was recognised; null texts and texts without letters go.

    The languages are learned from the documents' own labels.  Where none has a label
    there is nothing to tell languages apart by, and every text with a letter stays.
    """
    prepare_workers(spark)
    profiles = stored(language_id.learn_profiles(docs), "profiles")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.select(F.struct("*").alias("document")), profiles)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; of several such rows, the last.

    Null and empty texts are one text, of which one document stays.
    """
    prepare_workers(spark)
    numbered = _numbered(docs)
    copies = exact_dedup.exact_duplicates(_texts(numbered)).where("group_size > 1")
    members = copies.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return _one_of_each(numbered, members, F.max_by("row", F.struct("doc_id", "row")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; of several such rows, the first.

    Texts without words, null and empty ones among them, form one group.
    """
    prepare_workers(spark)
    numbered = _numbered(docs)
    groups = simhash.near_duplicates(spark, _texts(numbered), SHINGLE_WORDS, MAX_BITS)
    members = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return _one_of_each(numbered, members, F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents by training sequence and offset, with their token ids.

    A null or empty text is packed as its end id alone, and rows without an id like any other.
    """
    prepare_workers(spark)
    pieces = packing.pack(docs, word_vocabulary(), PACK_END_ID, memory=0.5)  # workers still hold earlier stages' data
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
