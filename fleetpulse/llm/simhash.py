"""Near-duplicate documents by SimHash fingerprints, found through an inverted index over byte positions.

Two fingerprints that differ in at most three bits share at least five of
their eight bytes.  Single-byte posting lists would hold a 256th of the corpus
each, so the index keeps their four-way intersections instead: the postings of
fourteen sets of four positions, chosen so that any five positions contain at
least one of the sets.  A pair that meets there has its shared positional
bytes tallied; pairs with the guaranteed minimum go on to the exact bit count.
"""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.scratch import written
from fleetpulse.llm.shingles import fingerprints

BYTES = range(8)
# The positions' binary numbers cancel out: every three positions lie in exactly one such set, and so do the
# complements, which makes every five positions hold at least one whole set.
POSITION_SETS = [s for s in combinations(BYTES, 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
MAX_BITS = 3


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash fingerprint of a whole text as a signed long; null and blank texts have 0."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view("int64"))

    return run(text)


def _byte(fp: Column, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(F.lit(255))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a > b`` of different fingerprints (column ``fp``, distinct) that differ in at most ``max_bits`` bits.

    ``max_bits`` may be 0 to 3: with more, fewer than five bytes are sure to agree.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the position sets guarantee a meeting for at most 3 differing bits")
    masks = [sum(255 << 8 * p for p in s) for s in POSITION_SETS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                             .alias("list", "shared"))
    x, y = postings.alias("x"), postings.alias("y")
    a, b = F.col("x.fp"), F.col("y.fp")
    differing = a.bitwiseXOR(b)
    tally = sum((F.when(_byte(differing, p) == 0, 1).otherwise(0) for p in BYTES), F.lit(0))
    meets = (F.col("x.list") == F.col("y.list")) & (F.col("x.shared") == F.col("y.shared")) & (a > b)
    return (x.join(y, meets & (tally >= len(BYTES) - max_bits) & (F.bit_count(differing) <= max_bits))
            .select(a.alias("a"), b.alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id reachable over links.

    Documents with equal fingerprints are one node, so a group of copies of
    any size adds one row to the search.  Documents of null id take part and
    get the smallest non-null id of their group.  Other columns are ignored.
    An empty table gives an empty result.
    """
    prints = written(docs.select(F.col(id_col).alias("doc_id"), simhash_fingerprint(text_col, shingle_words).alias("fp")),
                     "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    groups = connected_components(fingerprint_links(nodes.select("fp"), max_bits))
    linked = written(nodes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")), "groups")
    smallest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = linked.join(smallest, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group, with their columns as they are.

    Rows that repeat an id all stay or all go; rows without one stay only if their whole group has none.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
