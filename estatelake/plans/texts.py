"""Near-duplicate listing descriptions by word-shingle overlap.

Each listing's latest description is cut into the set of its five-word shingles (lower case,
split on white space), each shingle hashed to 64 bits.  Identical shingle sets are collapsed
to one text first, so a description copied onto many listings is compared once.  Candidate
pairs of texts come from banded MinHash: 128 minimum hashes in 16 bands of 8; two texts become
candidates when any band agrees, which finds a pair of Jaccard similarity 0.8 with probability
0.95 and 0.9 with probability above 0.9999, while pairs below 0.5 rarely meet.  Every candidate
is then scored by the exact Jaccard similarity of the hashed shingle sets, and listing pairs
are expanded from the text pairs (plus the pairs that share one text).

All steps are joins and aggregations on hashed keys; no step gathers a group's members in one
row, and the only pairs produced within a group are those the result itself contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.stats import materialize
from estatelake.plans.details import latest_fetch_sql
from estatelake.sources.catalog import Catalog

SHINGLE_WORDS = 5
MIN_WORDS = 5
BANDS = 16
ROWS_PER_BAND = 8
THRESHOLD = 0.8

# White space as a plain str.split() sees it: Unicode white space and the separators 1C-1F.
WHITESPACE = r"(?U)[\\s\\x{1c}-\\x{1f}]+"

SHINGLES_SQL = """
WITH words AS (
  SELECT global_id, filter(split(lower(description), '{ws}'), w -> w <> '') AS words
  FROM {latest} WHERE description IS NOT NULL)
SELECT global_id,
       array_sort(array_distinct(transform(sequence(1, size(words) - {k} + 1),
                                           i -> xxhash64(concat_ws(' ', slice(words, i, {k})))))) AS shingles
FROM words WHERE size(words) >= {min_words}
"""

NEAR_PAIRS_SQL = """
WITH texts AS (
  SELECT xxhash64(shingles) AS text_id, first(shingles) AS shingles
  FROM {shingled} GROUP BY xxhash64(shingles), shingles),
signed AS (
  SELECT text_id, shingles,
         transform(sequence(0, {hashes} - 1),
                   j -> array_min(transform(shingles, h -> xxhash64(j, h)))) AS minhash
  FROM texts),
bands AS (
  SELECT text_id, b.pos AS band, xxhash64(b.pos, b.rows) AS bucket
  FROM signed LATERAL VIEW posexplode(
      transform(sequence(0, {bands} - 1), x -> slice(minhash, x * {rows} + 1, {rows}))) b AS pos, rows),
candidates AS (
  SELECT DISTINCT a.text_id AS text_a, b.text_id AS text_b
  FROM bands a JOIN bands b ON a.band = b.band AND a.bucket = b.bucket AND a.text_id < b.text_id),
scored AS (
  SELECT c.text_a, c.text_b,
         size(array_intersect(x.shingles, y.shingles)) / size(array_union(x.shingles, y.shingles)) AS similarity
  FROM candidates c
  JOIN texts x ON c.text_a = x.text_id
  JOIN texts y ON c.text_b = y.text_id),
members AS (
  SELECT global_id, xxhash64(shingles) AS text_id, shingles FROM {shingled}),
text_pairs AS (
  SELECT ma.global_id AS a, mb.global_id AS b, s.similarity
  FROM scored s
  JOIN members ma ON s.text_a = ma.text_id
  JOIN members mb ON s.text_b = mb.text_id
  WHERE s.similarity >= {threshold}
  UNION ALL
  SELECT ma.global_id, mb.global_id, 1.0D
  FROM members ma JOIN members mb
    ON ma.text_id = mb.text_id AND ma.shingles = mb.shingles AND ma.global_id < mb.global_id)
SELECT least(a, b) AS id_a, greatest(a, b) AS id_b, CAST(similarity AS DOUBLE) AS similarity
FROM text_pairs
"""


def shingle_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per listing, the sorted hashed five-word shingles of its latest description."""
    cat = Catalog(spark, base)
    return spark.sql(SHINGLES_SQL.format(ws=WHITESPACE, latest=latest_fetch_sql(cat),
                                         k=SHINGLE_WORDS, min_words=MIN_WORDS))


def near_duplicate_pairs(shingled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Listing pairs (id_a < id_b) whose shingle sets have Jaccard similarity >= threshold."""
    # the shingles are read several times, and from a written table Spark plans the joins fast
    materialize(shingled, "shingles").createOrReplaceTempView("near_dup_shingles")
    return shingled.sparkSession.sql(NEAR_PAIRS_SQL.format(
        shingled="near_dup_shingles", hashes=BANDS * ROWS_PER_BAND, bands=BANDS,
        rows=ROWS_PER_BAND, threshold=float(threshold)))


def near_duplicate_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of different listings whose latest descriptions are near copies."""
    return near_duplicate_pairs(shingle_sets(spark, base))
