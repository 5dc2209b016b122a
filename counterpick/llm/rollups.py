"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

An insert adds a document's count, a delete takes it away and a revision does both, so totals are sums of changes and
never need a recount. Each batch is folded to one row per group before it is stored. A batch that is delivered again,
or whose first attempt broke off, still counts once: every attempt is stored under a name of its own, and readers take
one whole attempt of each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterpick.llm.bpe import shipped

GROUP = ["source", "lang", "tokenizer"]
_TOTALS = "batch string, attempt string, source string, lang string, tokenizer string, n_docs long, n_tokens long, n_rows long"


def token_counts(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) of every document; a null text has no tokens."""
    encoder = shipped(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for batch in batches:
            counts = [bpe.n_tokens(text.as_py() or "") for text in batch.column(3)]  # one text at a time
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())],
                                             names=["doc_id", "source", "lang", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    counted = columns.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(version))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, "n_tokens", F.lit(1).alias("sign"))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, "n_tokens", F.lit(-1).alias("sign"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts; the group may change too, such as a corrected language."""
    return deleted(before).unionByName(inserted(after))


def commit(spark: SparkSession, path: str, batch: str, changes: DataFrame) -> None:
    """Store a batch of signed changes as one row per group that it touches."""
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("n_docs"),
        F.sum(F.coalesce("n_tokens", F.lit(0)) * F.col("sign")).cast("long").alias("n_tokens"))
    whole = sums.withColumn("n_rows", F.count("*").over(Window.partitionBy()))
    whole.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *GROUP,
                 "n_docs", "n_tokens", "n_rows").write.mode("append").parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """(source, lang, tokenizer, n_docs, n_tokens) over all batches; groups without documents are left out."""
    stored = spark.read.schema(_TOTALS).parquet(path)
    whole = (stored.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("n_rows").alias("n_rows"))
             .filter("n = n_rows").groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return (stored.join(whole, ["batch", "attempt"], "left_semi").groupBy(*GROUP)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs != 0 or n_tokens != 0"))
