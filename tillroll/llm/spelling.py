"""Groups spelling variants of words by permuterm rotations.

A word with an end marker, turned so that it starts behind one of its letters,
ends with that letter.  Turned words that agree in all but the last letter are
therefore words that differ in this one letter only, and a turned word that
equals the others' common start lacks the letter.  Sorting turned words by that
start brings all words together that one inserted, deleted or replaced letter
separates, without comparing any others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.groups import stored
from tillroll.llm.texts import pieces, span_hashes
from tillroll.session import new_work_dir

#: Runs of Latin letters; A-Z are put into lower case before.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Ends a word; no word contains it.
END = "$"
#: Words with more letters go by their first LONG letters and a digest, so that a run of a million letters stays small.
LONG = 200
#: Words that a task counts before it passes them on.
WORDS_HELD = 50_000


@dataclass(frozen=True)
class Spelling:
    """Which words are grouped."""

    #: Letters and occurrences that a word needs.
    letters: int = 5
    occurrences: int = 3
    #: How many times more frequent a word's form must be; at least 2, so that forms never lead in a circle.
    dominance: int = 2

    def __post_init__(self):
        if self.dominance < 2:
            raise ValueError("dominance must be at least 2")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch.column(0):
            for piece in pieces((text.as_py() or "").encode().lower()):
                counts.update(WORD.findall(piece.decode()))
                if len(counts) > WORDS_HELD:
                    yield flush()
    yield flush()


def word_counts(docs: DataFrame, spelling: Spelling = Spelling()) -> DataFrame:
    """word and n (its occurrences in all texts) for every word that is long and frequent enough."""
    counted = docs.select("text").mapInArrow(_count_words, "word string, n long")
    long_enough = counted.where(F.char_length("word") >= spelling.letters)
    return long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= spelling.occurrences)


def turned_words(words: DataFrame) -> DataFrame:
    """start, name, n, whole and first: every way to turn each word of ``words`` (word, name, n).

    ``start`` is the turned word, without its last letter unless ``whole``.
    ``first`` is false where the letter left out equals the one before it in the
    word: leaving out either gives the same word, so only the first one counts.
    """
    size = F.char_length("word")

    def from_letter(k):
        """The word turned to start with letter k, counted from 1; the letters before it stand behind END."""
        return F.concat(F.substr("word", k), F.lit(END), F.substr("word", F.lit(1), k - 1))

    def without_letter(k):
        return F.concat(F.substr("word", k + 1), F.lit(END), F.substr("word", F.lit(1), k - 1))

    whole = F.transform(
        F.sequence(F.lit(1), size + 1), lambda k: F.struct(from_letter(k).alias("start"), F.lit(True).alias("whole"), F.lit(True).alias("first"))
    )
    short = F.transform(
        F.sequence(F.lit(1), size),
        lambda k: F.struct(
            without_letter(k).alias("start"),
            F.lit(False).alias("whole"),
            ((k == 1) | (F.substr("word", k, F.lit(1)) != F.substr("word", k - 1, F.lit(1)))).alias("first"),
        ),
    )
    turned = words.where(size <= LONG).select("name", "n", F.inline(F.concat(whole, short)))
    # Words of LONG letters also meet the longer ones, as these without a letter.
    longer = words.where(size >= LONG).select("word", "name", "n")
    return turned.select(*TURNED).union(longer.mapInArrow(_turn_long_words, "start string, name string, n long, whole boolean, first boolean"))


TURNED = ["start", "name", "n", "whole", "first"]


def _turn_long_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``turned_words``, with a hash of each start, as there are as many starts as letters."""
    for batch in batches:
        for word, name, n in zip(*(column.to_pylist() for column in batch.columns)):
            letters = np.frombuffer((word + END).encode("utf-32-le"), dtype=np.uint32)
            size = len(letters)
            at = np.arange(size)
            twice = np.concatenate([letters, letters])
            starts, first = span_hashes(twice, at, at + size), np.ones(size, dtype=bool)
            if size - 1 > LONG:
                at = at[:-1]
                starts = np.concatenate([starts, span_hashes(twice, at + 1, at + size)])
                first = np.concatenate([first, [True], letters[1:-1] != letters[:-2]])
            for low in range(0, len(starts), 10_000):
                part = starts[low : low + 10_000]
                columns = [[f"{x:x}" for x in part.tolist()], [name] * len(part), [n] * len(part), np.arange(low, low + len(part)) < size, first[low : low + 10_000]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=TURNED)


def near_words(words: DataFrame) -> DataFrame:
    """name, n_near, form and form_n: the number of near words and the most frequent one, for words that have any.

    Ties go to the name that is first in code-point order.  A start is shared by
    one whole word and one word for each letter of the alphabet at most.
    """
    member = F.struct((-F.col("n")).alias("rank"), "name", "whole", "first")
    groups = turned_words(words).groupBy("start").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def near(one):
        """The others of the group that differ from ``one`` by one letter."""
        return F.filter("members", lambda other: (other["name"] != one["name"]) & (~one["whole"] | other["first"]) & (~other["whole"] | one["first"]))

    found = groups.select(F.explode(F.transform("members", lambda one: F.struct(one["name"].alias("name"), near(one).alias("near")))).alias("m"))
    found = found.where(F.size("m.near") > 0).select(
        "m.name", F.size("m.near").alias("count"), F.array_min(F.transform("m.near", lambda x: F.struct(x["rank"], x["name"]))).alias("best")
    )
    best = found.groupBy("name").agg(F.sum("count").alias("n_near"), F.min("best").alias("best"))
    return best.select("name", "n_near", F.col("best.name").alias("form"), (-F.col("best.rank")).alias("form_n"))


def with_roots(forms: DataFrame, work: str) -> DataFrame:
    """``forms`` (name, form) with ``root``, the last name that forms lead to.

    Each round doubles the steps that are followed.  Forms are ever more
    frequent, so chains are short and have an end.
    """
    reached = stored(forms.select("name", F.col("form").alias("root")), f"{work}/roots0")
    step = 0
    while True:
        further = reached.select(F.col("name").alias("root"), F.col("root").alias("next"))
        joined = reached.join(further, "root", "left")
        step += 1
        after = stored(joined.select("name", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{work}/roots{step}")
        reached = after.select("name", "root")
        if after.where("moved").isEmpty():
            return forms.join(reached, "name")


def spelling_variants(docs: DataFrame, spelling: Spelling = Spelling()) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of ``docs`` (text) that is long and frequent enough.

    A word's form is its most frequent near word if that one is clearly more
    frequent, else NULL; ties go to the first in code-point order, but for words that agree in
    their first LONG letters, which go by digest.  NULL and empty texts have no words, and an
    empty table gives an empty result.  Other columns are not read.
    """
    work = new_work_dir(docs.sparkSession, "spelling")
    name = F.when(F.char_length("word") <= LONG, F.col("word")).otherwise(F.concat(F.substr("word", F.lit(1), F.lit(LONG)), F.sha2("word", 256)))
    words = stored(word_counts(docs, spelling).withColumn("name", name), f"{work}/words")
    near = stored(near_words(words), f"{work}/near")
    found = words.join(near, "name", "left")
    dominant = F.col("form_n") >= spelling.dominance * F.col("n")
    found = found.select(
        "word", "name", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("form")).alias("form"), F.when(dominant, F.col("form_n")).alias("form_n"),
    )
    forms = stored(found.where("form IS NOT NULL").select("name", "form"), f"{work}/forms")
    found = found.join(with_roots(forms, work).select("name", "root"), "name", "left")
    # Long words get their letters back.
    for column in ("form", "root"):
        letters = words.where("word <> name").select(F.col("name").alias(column), F.col("word").alias("letters"))
        found = found.join(letters, column, "left").withColumn(column, F.coalesce("letters", column)).drop("letters")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
