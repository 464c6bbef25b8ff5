"""Exact copies of whole texts, found in two passes with a Bloom filter.

The first pass counts a 64-bit hash of every text and puts those that occur
more than once into a filter, which is as large as their number asks for. The
second pass sends only rows that the filter holds through a shuffle; all
others are unique for certain and pass straight on, whatever else they carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import quoted, saved, table

#: Bits of one page of the filter, one value of Spark's bitmap functions. All bits of a hash lie in one page.
PAGE_BITS = 32768
#: Bits set for each hash, and bits of the filter for each hash in it: one unique row in 400 then shuffles needlessly.
PROBES = 4
BITS_A_HASH = 16
#: The largest filter, 64 MB: enough for 33 million repeated texts. With more, more rows shuffle; the result stays the same.
MOST_BITS = 1 << 29


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty.

    Plain replacements do most of it; a regular expression, which costs several
    times as much, runs only on texts that then hold two spaces in a row.
    """
    spaced = F.coalesce(text, F.lit(""))
    for code in range(0x09, 0x0E):
        spaced = F.replace(spaced, F.lit(chr(code)), F.lit(" "))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def _probes(width: int) -> Column:
    """The bits of ``_hash`` in its page, from parts of a second hash."""
    second = F.xxhash64("_hash")
    return F.array(*[F.pmod(F.shiftright(second, 15 * k), F.lit(width)) for k in range(PROBES)])


def with_filter_hits(hashed: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``hashed`` with ``_hit``: false only where no other row has the same ``_hash``."""
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = saved(counts.where("_n > 1").select("_hash"), "repeated_hashes")
    wanted = min(most_bits, repeated.count() * BITS_A_HASH)
    pages, width = max(1, -(-wanted // PAGE_BITS)), min(most_bits, PAGE_BITS)
    page = F.pmod("_hash", F.lit(pages)).alias("_page")
    bits = repeated.select(page, F.explode(_probes(width)).alias("_bit"))
    # At most ``most_bits`` in all, which bounds the broadcast.
    maps = saved(bits.groupBy("_page").agg(F.expr("bitmap_construct_agg(_bit)").alias("_map")), "filter")
    tested = hashed.withColumns({"_page": F.pmod("_hash", F.lit(pages)), "_bits": _probes(width)})
    octet = "cast(conv(hex(substring(_map, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)"
    hit = F.expr(f"_map is not null and forall(_bits, bit -> (shiftright({octet}, cast(bit % 8 as int)) & 1) = 1)")
    return tested.join(F.broadcast(maps), "_page", "left").withColumn("_hit", hit).drop("_page", "_bits", "_map")


def with_fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_sha256``, the SHA-256 of each normalised text in UTF-8."""
    return docs.withColumn("text_sha256", F.sha2(normalised(F.col(text_col)), 256))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", bits: int = MOST_BITS) -> DataFrame:
    """All rows and columns of ``docs``, which has ``text_sha256``, with ``keep_id``, ``group_size`` and ``kept``.

    Of rows with equal normalised texts the one with the smallest id stays; a
    row without id stays only if no other has one, and of rows with the same
    id one stays. A null text counts as empty. An empty table gives an empty
    result. Columns of ``docs`` with the names of the new ones are replaced.
    ``bits`` bounds the filter's size.
    """
    new = ["keep_id", "group_size", "kept"]
    docs = docs.drop(*new)
    # One column holds the row, so that its names cannot clash with those used here.
    whole = F.struct(*quoted(docs.columns)).alias("_doc")
    tested = with_filter_hits(docs.select(whole, "text_sha256", F.xxhash64("text_sha256").alias("_hash")), bits)

    alone = tested.where(~F.col("_hit")).withColumns(
        {"keep_id": F.col("_doc")[id_col], "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    again = saved(tested.where("_hit").withColumn("_row", F.monotonically_increasing_id()), "possibly_repeated")
    given = F.col("_doc")[id_col]
    first = F.min(F.struct(given.isNull().alias("none"), given.alias("id"), F.col("_row").alias("row")))
    groups = saved(
        again.groupBy("text_sha256").agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size")), "groups"
    )
    shared = again.join(groups, "text_sha256").withColumns(
        {"keep_id": F.col("_first.id"), "kept": F.col("_row") == F.col("_first.row")}
    )
    return alone.select("_doc.*", *new).unionByName(shared.select("_doc.*", *new))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: which document of its group of equal texts stays."""
    docs = table(spark, tables_dir, "documents")
    hashed = saved(with_fingerprint(docs).select("doc_id", "text_sha256"), "fingerprints")
    return mark_copies(hashed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The same result as SQL.
EXACT_COPIES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""
