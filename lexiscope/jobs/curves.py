"""Jobs on the course of whole books: arcs at any scale, turning points, and translations beside their originals.

The ``*_SQL`` constants are DuckDB queries stating the expected result for the default parameters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.text import POLARITIES
from lexiscope.jobs.common import Inputs
from lexiscope.jobs.corpus_sql import with_corpus
from lexiscope.jobs.emotions import emotions_by_language
from lexiscope.operators import curves as ops
from lexiscope.operators import running_sums
from lexiscope.operators.emotions import place_editions
from lexiscope.operators.lexicons import tagged_lexicons
from lexiscope.operators.tokens import attach_documents, listed_lines, numbered_lines
from lexiscope.plans.joins import small_side
from lexiscope.session import checkpoint_root, work_path


def arc_at_any_scale(
    spark: SparkSession,
    tables_dir: str,
    lexicon: str = "bing",
    chunk_sizes: Iterable[int] = (1, 7, 500, 2000),
    sums_dir: str | None = None,
) -> DataFrame:
    """Every document's sentiment arc at each of several chunk sizes, at least one.

    Reads the running sums in ``sums_dir``, and no tokens; without a folder, the
    corpus is tokenized first and its running sums are stored for all lexicons.
    """
    i = Inputs(spark, tables_dir)
    path = sums_dir or work_path(spark, "running-sums")
    if sums_dir is None:
        numbered = numbered_lines(listed_lines(i.catalog, i.corpus_lines))
        running_sums.write_running_sums(running_sums.running_sums(numbered, tagged_lexicons(i.lexicons)), path)
    sums = running_sums.read_running_sums(spark, path, lexicon)
    arcs = [
        running_sums.arc_from_sums(sums, size).withColumn("chunk_size", F.lit(size))
        for size in dict.fromkeys(chunk_sizes)
    ]
    found = attach_documents(reduce(DataFrame.unionByName, arcs), i.catalog)
    return found.select("chunk_size", "doc_id", "chunk", "score_sum", "tone")


ARC_AT_ANY_SCALE_SQL = with_corpus(
    """
, sizes AS (SELECT unnest([1, 7, 500, 2000])::INTEGER AS chunk_size),
arcs AS (
  SELECT chunk_size, t.doc_id, t.pos // chunk_size AS chunk, sum(b.score)::BIGINT AS score_sum
  FROM tokens t JOIN bing b USING (word) CROSS JOIN sizes GROUP BY ALL
)
SELECT *, CASE WHEN score_sum >= 0 THEN 'positive' ELSE 'negative' END AS tone FROM arcs
"""
)


def arc_turning_points(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", parts: int = 4
) -> DataFrame:
    """Where the mood of each book turns: its best division into a few stretches of even mood."""
    i = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    numbered = numbered_lines(listed_lines(i.catalog, i.corpus_lines)).checkpoint()
    curves = ops.score_curves(numbered, i.scored(lexicon))
    return ops.turning_points(attach_documents(curves, i.catalog), parts)


ARC_TURNING_POINTS_SQL = with_corpus(
    """
, steps AS (SELECT unnest(range(0, 100)) AS p),
scores AS (
  SELECT t.doc_id, t.pos * 100 // c.n_tokens AS p, sum(b.score) AS s
  FROM tokens t JOIN token_counts c USING (doc_id) JOIN bing b USING (word) GROUP BY 1, 2
), curve AS (
  SELECT d.doc_id, p, coalesce(s, 0) AS s FROM (SELECT DISTINCT doc_id FROM scores) d CROSS JOIN steps
  LEFT JOIN scores USING (doc_id, p)
), pieces AS (
  SELECT c.doc_id, a.p AS a, b.p + 1 AS b, sum(c.s * c.s) - sum(c.s) * sum(c.s) / count(*)::DOUBLE AS cost, avg(c.s) AS mean
  FROM steps a JOIN steps b ON b.p >= a.p + 9 JOIN curve c ON c.p BETWEEN a.p AND b.p GROUP BY ALL
), cuts AS (
  SELECT w.doc_id, w.b AS c1, x.b AS c2, y.b AS c3, w.cost + x.cost + y.cost + z.cost AS cost
  FROM pieces w JOIN pieces x ON x.doc_id = w.doc_id AND x.a = w.b JOIN pieces y ON y.doc_id = w.doc_id AND y.a = x.b
  JOIN pieces z ON z.doc_id = w.doc_id AND z.a = y.b WHERE w.a = 0 AND z.b = 100
), good AS (SELECT * FROM cuts c WHERE cost <= (SELECT min(cost) FROM cuts d WHERE d.doc_id = c.doc_id) * (1 + 1e-9)),
best AS (SELECT doc_id, min((c1, c2, c3)) AS c FROM good GROUP BY doc_id),
ends AS (
  SELECT doc_id, unnest([1, 2, 3, 4]) AS part, unnest([0, c[1], c[2], c[3]]) AS a, unnest([c[1], c[2], c[3], 100]) AS b FROM best
)
SELECT e.doc_id, part::INTEGER AS part, e.a::INTEGER AS first_percent, (e.b - 1)::INTEGER AS last_percent, mean AS mean_score
FROM ends e JOIN pieces p ON p.doc_id = e.doc_id AND p.a = e.a AND p.b = e.b
"""
)


def translation_arc_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each translated edition's emotional course is from the original's, as it stands and after stretching."""
    i = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    polar = i.lexicons.emotion.where((F.col("value") > 0) & F.col("sentiment").isin(POLARITIES))
    scored = polar.select(
        "lang", "word", F.when(F.col("sentiment") == "positive", 1).otherwise(-1).alias("score")
    ).distinct()
    editions = place_editions(i.tables.editions, i.catalog, emotions_by_language(i.lexicons.emotion))
    placed = editions.where("reason is null").select("edition_id", "lang", "doc_id").checkpoint()
    texts = i.tables.edition_lines.join(small_side(placed.select("edition_id")), "edition_id", "left_semi")
    numbered = numbered_lines(texts.withColumnRenamed("edition_id", "file")).withColumnRenamed("file", "edition_id")
    languages = small_side(placed.select("edition_id", "lang"))
    own = ops.score_curves(numbered.join(languages, "edition_id").checkpoint(), scored, "edition_id", by=("lang",))
    originals = i.catalog.join(small_side(placed.select("doc_id").distinct()), "doc_id", "left_semi")
    books = numbered_lines(listed_lines(originals, i.corpus_lines)).checkpoint()
    english = scored.where("lang = 'english'").drop("lang")
    theirs = attach_documents(ops.score_curves(books, english), originals)
    pairs = placed.join(own.withColumnRenamed("curve", "own"), "edition_id", "left").join(
        theirs.withColumnRenamed("curve", "original"), "doc_id", "left"
    )
    return ops.aligned_curves(pairs)
