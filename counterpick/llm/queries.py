"""One function per query: each reads its table below a folder, applies an operator to all rows and returns digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpick.llm import bpe, chat, html, lines, manifest, mixing, neardup, quality, repeats, rollups, scoring, vectors, warc
from counterpick.llm.text import shared_folder, stored, words


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, whether the basic rules reject it, and whether the cascade keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    order = quality.cascade_order(docs)
    split = docs.withColumn("words", words(F.col("text")))
    taken = quality.measures(F.col("text"), F.col("words"))
    measured = split.select("doc_id", *[value.alias(name) for name, value in taken.items()])
    found = {name: F.col(name) for name in taken}
    base_failed = quality.BASE_RULES[0].rejects(found) | quality.BASE_RULES[1].rejects(found)
    return measured.select("*", base_failed.alias("base_failed"), quality.verdict(order, found).alias("rejected_by")) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    queue = mixing.queued(sized, "size", "source", ["doc_id"])
    return queue.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("taken_times")).alias("taken"), "source")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because an earlier document holds them, and a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = lines.deduplicated(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = bpe.encoded(docs, tokenizer_path(), ["doc_id"])
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer: of all documents, and after later changes.

    All documents are counted and committed as one batch, which is delivered twice and counts once; all_docs and
    all_tokens are its totals. Then documents that lose repeated lines get revised counts, and those labelled toxic are
    withdrawn with the counts that they have by then; n_docs and n_tokens are what is left.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    toxic = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 1").select("doc_id")
    counts = stored(rollups.token_counts(docs, tokenizer_path(), "word_bpe_49k"), "token-counts")
    path = shared_folder(spark, "token-totals")
    for _ in range(2):
        rollups.commit(spark, path, "all documents", rollups.inserted(counts))
    first = stored(rollups.totals(spark, path), "first-totals")

    # Counts of lines add up to that of a text, so only the lines that go are counted anew.
    lost = stored(rollups.token_counts(lines.removed(docs), tokenizer_path(), "word_bpe_49k"), "lost-tokens").groupBy(
        F.col("doc_id").alias("shorter")).agg(F.max("n_tokens").alias("n_lost"))  # repeated rows lose the same lines
    both = stored(counts.join(lost, F.col("doc_id").eqNullSafe(F.col("shorter")), "left").withColumn(
        "n_left", F.col("n_tokens") - F.coalesce("n_lost", F.lit(0))), "revised-counts")
    changed = both.filter("n_lost is not null")
    current = both.withColumn("n_tokens", F.col("n_left"))
    rollups.commit(spark, path, "shorter documents", rollups.revised(changed, changed.withColumn("n_tokens", F.col("n_left"))))
    rollups.commit(spark, path, "toxic documents", rollups.deleted(current.join(toxic, "doc_id", "left_semi")))
    left = rollups.totals(spark, path).select(*[F.col(name).alias(f"{name}_left") for name in rollups.GROUP], F.col("n_docs").alias("left_docs"), F.col("n_tokens").alias("left_tokens"))
    groups = [F.col(name).eqNullSafe(F.col(f"{name}_left")) for name in rollups.GROUP]
    return first.join(left, groups, "left").select(
        *rollups.GROUP, F.col("n_docs").alias("all_docs"), F.col("n_tokens").alias("all_tokens"),
        F.coalesce("left_docs", F.lit(0)).alias("n_docs"), F.coalesce("left_tokens", F.lit(0)).alias("n_tokens"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return html.extracted(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _chat_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = row["formatted"]
            turns = chat.parsed(text)
            said = chat.loss_text(text, row["loss_starts"], row["loss_ends"])
            whole = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((row["conv_id"], len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                         hashlib.sha256(said.encode()).hexdigest(), len(text)))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=names)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text that the loss covers."""
    messages = conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    return chat.formatted(messages).mapInArrow(
        _chat_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies of every document, and whether it is the one that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return neardup.classes(docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every embedding among those with its label."""
    found = vectors.near_equal(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of six sevenths of them; the seventh is held out by a checksum of its id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return scoring.scored(docs, training).withColumn("held_out", ~F.col("training")).drop("training")


def manifest_digests(docs: DataFrame) -> DataFrame:
    """The leaf, tree and proof of every document, and whether it still fits the root with the text of `found_text`.

    `found_text` is what was found of a document where `checked` is true; others are checked as they are.
    """
    rows = manifest.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"],
                             edits={"text": F.col("found_text")}, edited=F.col("checked"))
    folded = F.coalesce(F.try_element_at("version", F.lit(-1)), "edited_leaf", "leaf")
    return rows.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                       folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the longest one, and digests of all and of the collapsed text."""
    found = repeats.periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"),
                        F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").alias("listed"), "collapsed")
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return best.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(length * 1000 / period).alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read back what each became: a response with its payload, or a revisit of one.

    Length and digest of responses are taken from the payloads read; those of revisits stand in their headers, and
    nothing else is unpacked for them.
    """
    path = shared_folder(spark, "web-archive")
    warc.write(spark.read.parquet(f"{folder}/pages.parquet"), path)
    responses = warc.read(spark, path, ["record_id", "record_type", "payload"]).filter("record_type = 'response'").select(
        "record_id", "record_type", F.lit(None).cast("string").alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32(F.sha1("payload")).alias("payload_digest"))
    revisits = warc.read(spark, path, ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]).filter(
        "record_type = 'revisit'")
    return responses.unionByName(revisits).select(
        warc.id_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.id_of(F.col("refers_to")).alias("refers_to"))
