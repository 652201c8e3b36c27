"""Groups of words that are spelling variants of one another.

Words are near when one inserted, deleted or replaced code point turns one
into the other.  Such an edit changes the counts of at most two letters by
one, so the vectors of letter counts are at a squared distance of at most two.

1. Words are counted over all documents.
2. Each word goes to a cell, named by how many letters of each of a few fixed
   letter groups it has.  One edit leads to the same cell or to one next to
   it, which holds words of the same or an adjacent length.
3. Within a task, products of blocks of letter counts (a Gram matrix) give the
   squared distances of the words of a cell to those of the cells around it.
   Only pairs at a distance of at most two are compared letter by letter.
4. Every word takes the much more frequent of its near words as its form, and
   forms are followed to the last one, the root.

Crowded cells are cut into blocks, whose pairs go to different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshare.session import shared_dir

LETTER_RUN = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH = 6
MIN_COUNT = 5
TIMES_MORE = 5
CELL_GROUPS = 4
CELL_WORDS = 20_000  # words of a cell that one task compares with others
_COLUMNS = 64
_ROWS = 2048
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z, and no other letters, in lower case."""
    return F.translate(text, _UPPER, _UPPER.lower())


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text."""
    return F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0))


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` code points
    occurs in all texts, from ``min_count`` on.  Words are runs of Latin
    letters, with A to Z in lower case.  Null texts have no words."""
    runs = docs.select(F.explode(letter_runs(F.col(text_col))).alias("run"))
    counts = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    return (counts.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns
    ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _letters(words: list[str], columns: int) -> np.ndarray:
    """How many letters of each word fall into each column; letters share a
    column where their code points are equal modulo ``columns``."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) % columns
    at = np.repeat(np.arange(len(words)) * columns, sizes) + codes
    return np.bincount(at, minlength=len(words) * columns).reshape(-1, columns)


def near_pairs(home: list[str], others: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all near words in ``home`` and ``others``."""
    for first in range(0, len(home), _ROWS):
        rows = _letters(home[first:first + _ROWS], _COLUMNS).astype(np.float32)
        row_sizes = (rows * rows).sum(axis=1)
        for second in range(0, len(others), _ROWS):
            columns = _letters(others[second:second + _ROWS], _COLUMNS).astype(np.float32)
            # |a - b|² <= 2, written so that the product is the only large term.
            least = (row_sizes[:, None] - 2) / 2 + (columns * columns).sum(axis=1) / 2
            for i, j in zip(*(part.tolist() for part in np.nonzero(rows @ columns.T >= least))):
                if one_edit(home[first + i], others[second + j]):
                    yield first + i, second + j


def _cells(groups: int):
    """Adds the cell of each word, and the cells around it of which each pair
    of neighbours has one direction."""
    unit = np.eye(groups, dtype=np.int64)
    around = np.array([np.zeros(groups, np.int64), *unit,
                       *(unit[i] - unit[j] for i in range(groups) for j in range(i + 1, groups))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _letters(batch.column(0).to_pylist(), groups)
            # A group's count fits 15 bits but for words of over 30,000 letters,
            # where cells that share a number only cost time.
            factors = (np.int64(1) << (15 * np.arange(groups))) if groups <= 4 else np.int64(31) ** np.arange(groups)
            near = ((counts[:, None, :] + around) * factors).sum(axis=2)
            ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * len(around))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((counts * factors).sum(axis=1)),
                 pa.ListArray.from_arrays(ends, pa.array(near.ravel()))], ["word", "n", "cell", "near_cells"])

    return place


def _compare(rows: pa.Table) -> pa.Table:
    """Near pairs between the words at home in a cell and its visitors, in
    both directions."""
    columns = {name: rows.column(name).to_pylist() for name in ("word", "n", "visitor", "own")}
    words, n, visitor, own = columns.values()
    home = [i for i, v in enumerate(visitor) if not v]
    others = [i for i, v in enumerate(visitor) if v]
    found = [(home[i], others[j]) for i, j in near_pairs([words[i] for i in home], [words[i] for i in others])]
    # Words of the same cell meet twice.
    found = [(i, j) for i, j in found if not own[j] or words[i] < words[j]]
    both = found + [(j, i) for i, j in found]
    return pa.table({"word": pa.array([words[i] for i, _ in both], pa.string()),
                     "near": pa.array([words[j] for _, j in both], pa.string()),
                     "near_n": pa.array([n[j] for _, j in both], pa.int64())})


def near_words(counts: DataFrame, cell_words: int = CELL_WORDS, groups: int = CELL_GROUPS) -> DataFrame:
    """All pairs of near words among ``counts`` (``word, n``), which holds each
    word once: ``word, near, near_n``, each pair in both directions."""
    placed = counts.select("word", F.col("n").cast("long").alias("n")).mapInArrow(
        _cells(groups), "word string, n bigint, cell bigint, near_cells array<bigint>").checkpoint()
    home = placed.select("word", "n", "cell", F.lit(False).alias("visitor"), F.lit(True).alias("own"))
    visits = (placed.select("word", "n", F.col("cell").alias("from"), F.explode("near_cells").alias("cell"))
              .select("word", "n", "cell", F.lit(True).alias("visitor"), (F.col("from") == F.col("cell")).alias("own")))
    both = home.union(visits)
    parts = (both.groupBy("cell").agg(F.count_if(~F.col("visitor")).alias("homes"), F.count_if("visitor").alias("visits"))
             .where("homes > 0")
             .select("cell", F.ceil(F.col("homes") / cell_words).alias("home_parts"),
                     F.ceil(F.col("visits") / (10 * cell_words)).alias("visit_parts")))
    # Each part of a cell's words meets each part of its visitors once.
    own_parts = F.when(F.col("visitor"), F.col("visit_parts")).otherwise(F.col("home_parts"))
    met_parts = F.when(F.col("visitor"), F.col("home_parts")).otherwise(F.col("visit_parts"))
    part, met = F.pmod(F.xxhash64("word"), own_parts), F.explode(F.sequence(F.lit(0).cast("long"), met_parts - 1))
    dealt = (both.join(parts, "cell").select("word", "n", "cell", "visitor", "own", part.alias("part"), met.alias("met"))
             .withColumns({"home_part": F.when(F.col("visitor"), F.col("met")).otherwise(F.col("part")),
                           "visit_part": F.when(F.col("visitor"), F.col("part")).otherwise(F.col("met"))}))
    return dealt.groupBy("cell", "home_part", "visit_part").applyInArrow(
        _compare, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms.  Each step jumps
    twice as far; counts rise along a chain, so it ends."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def group_variants(counts: DataFrame, times: float = TIMES_MORE, **options) -> DataFrame:
    """One row per word of ``counts`` (``word, n``, each word once): ``word,
    form, root, n, n_near, form_n``.

    ``form`` is the near word of largest ``n``, the first in code-point order
    among equals, if it is at least ``times`` as frequent as the word; else
    null.  ``root`` is the last of the forms that follow one another, or the
    word itself.  ``n_near`` counts near words.
    """
    shared_dir(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint()
    best = (near_words(counts, **options).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    known = (counts.join(best, "word", "left")
             .withColumn("taken", -F.col("best.n") >= F.lit(times) * F.col("n"))
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(F.col("taken"), F.col("best.near")).alias("form"),
                     F.when(F.col("taken"), -F.col("best.n")).alias("form_n")).checkpoint())
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT, times: float = TIMES_MORE) -> DataFrame:
    """:func:`group_variants` over the words of whole texts that have at least
    ``min_length`` letters and ``min_count`` occurrences.

    Null and empty texts have no words, repeated rows count again, and an
    empty table gives no rows.  Other columns are ignored.
    """
    return group_variants(count_words(docs, text_col, min_length, min_count), times)
