"""Token counts kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a batch of
inserts, deletes and revised counts only adds its own sums to them.  A batch has
an id and counts once, however often it is sent.

Every commit writes new totals to a folder of their own, then one row to a log.
A run that stops in between leaves the log, and so the totals, as they were.
One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import VOCABULARY, encoded, read_vocabulary
from tillroll.llm.groups import stored
from tillroll.llm.mixing import word_count
from tillroll.session import new_work_dir, read_table

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, docs long, tokens long"
_LOG = "number long, batch string, totals string"


def inserted(counts: DataFrame, sign: int = 1) -> DataFrame:
    """Changes for new documents: ``counts`` has source, lang, tokenizer and tokens (NULL counts as 0)."""
    return counts.select(*KEYS, F.lit(sign).cast("long").alias("docs"), (sign * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for documents that go; ``counts`` as they were counted before."""
    return inserted(counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents counted anew, be it for another text, source or tokenizer."""
    return deleted(before).union(inserted(after))


class TokenTotals:
    """Totals in a lasting folder that all of the cluster can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        # The first row stands for empty totals; an existing log stays as it is.
        spark.createDataFrame([(0, None, None)], _LOG).coalesce(1).write.mode("ignore").parquet(f"{self.folder}/log")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(f"{self.folder}/log")

    def read(self) -> DataFrame:
        """source, lang, tokenizer, docs and tokens after the last commit."""
        last = self._log().orderBy(F.desc("number")).first()
        if last is None or last.totals is None:
            return self.spark.createDataFrame([], _TOTALS)
        return self.spark.read.schema(_TOTALS).parquet(f"{self.folder}/{last.totals}")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if this batch has been counted before."""
        log = self._log()
        if not log.where(F.col("batch") == batch).isEmpty():
            return False
        sums = [F.sum(c).alias(c) for c in ("docs", "tokens")]
        # Changes are summed first, so the totals meet one row for each key.
        totals = self.read().union(changes.groupBy(*KEYS).agg(*sums)).groupBy(*KEYS).agg(*sums)
        name = f"totals-{uuid.uuid4().hex}"
        totals.where("docs <> 0 OR tokens <> 0").write.parquet(f"{self.folder}/{name}")
        number = log.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        self.spark.createDataFrame([(number, batch, name)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return True


def token_totals_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens of the whole table by source, language and tokenizer.

    Documents enter with their number of words as a first estimate.  A second
    batch revises it by the exact number of tokens, and is sent twice, as after
    a lost answer.
    """
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "token-counts")
    exact = encoded("text", read_vocabulary())["n_tokens"]
    counts = stored(docs.select("source", "lang", word_count("text").alias("words"), exact.alias("exact")), f"{work}/counts")
    estimate = counts.select("source", "lang", F.lit("words").alias("tokenizer"), F.col("words").alias("tokens"))
    final = counts.select("source", "lang", F.lit(VOCABULARY.removesuffix(".json")).alias("tokenizer"), F.col("exact").alias("tokens"))
    totals = TokenTotals(spark, f"{work}/totals")
    totals.commit("arrival", inserted(estimate))
    for _ in range(2):
        totals.commit("encoding", revised(estimate, final))
    return totals.read()
