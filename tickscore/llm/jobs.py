"""Jobs over the text, vector and web tables of a data folder.

Each takes the Spark session and the folder that holds the tables, applies one
operator of this package to the whole table, and returns one row per input
row or group with counts and digests of the operator's output, by which two runs
or two implementations can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.llm import bpe, chat, imatch, importance, infill, jaccard, mixture, neighbours, pii, quality, substrings, toxicity, warc
from tickscore.llm.words import word_count
from tickscore.session import new_run_folder
from tickscore.sources.logs import read_table

BASE_KINDS = ("email", "ip", "card", "phone")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    measured = quality.measure(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & quality.verdict())


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words a weighted mix takes of every document, in training order."""
    docs = read_table(spark, base, "documents")
    placed = mixture.place(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), F.col("size"))
    return placed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "positions")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document: counts by kind, a digest of the basic kinds, and all spans."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", pii.find_spans(F.coalesce("text", F.lit(""))).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(of(*BASE_KINDS)), 256).alias("base_sha256"),
        written("found").alias("spans"),
    )


def default_ranks() -> str:
    """The rank file used unless a job is given another: in the folder the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(ranks_path or default_ranks())
    encoded = bpe.encode(read_table(spark, base, "documents").select("doc_id", "text"), ranks)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = [str(i) for i in range(len(bpe.vocabulary(ranks)))]
        doc = None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = zip(*((d, n, i.hexdigest(), b.hexdigest()) for d, n, i, b in done), strict=True) if done else [[]] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

        for batch in batches:
            done = []
            ids, chunk, tokens = (batch.column(c) for c in ("doc_id", "chunk", "tokens"))
            for i in range(len(batch)):
                if chunk[i].as_py() == 0:
                    if doc:
                        done.append(doc)
                    doc = (ids[i].as_py(), 0, hashlib.sha256(), hashlib.sha256())
                found = tokens[i].values.to_numpy().tolist()
                if found:
                    doc[2].update(((" " if doc[1] else "") + " ".join(map(written.__getitem__, found))).encode())
                    doc[3].update(bpe.decode_tokens(found, ranks))
                    doc = (doc[0], doc[1] + len(found), *doc[2:])
            yield rows(done)
        if doc:
            yield rows([doc])

    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them.

    A document whose id, written as text, has a CRC-32 divisible by 5 is held
    out: its label is never used, so the scores of those documents tell how good the model is.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, base, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation as read back from its formatted output."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = None

        def row(c: dict) -> dict:
            return c | {"turns_sha256": c["turns_sha256"].hexdigest(), "loss_sha256": c["loss_sha256"].hexdigest()}

        for batch in batches:
            done = []
            for conv, in_order, segments in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation is None or conversation["conv_id"] != conv:
                    if conversation:
                        done.append(row(conversation))
                    conversation = {"conv_id": conv, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                                    "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "in_order": True}
                formatted = "".join(s["text"] for s in segments)
                for role, text in chat.read_turns(formatted):
                    conversation["n_turns"] += 1
                    conversation["turns_sha256"].update(f"{role}\n{text}\n".encode())
                learned = "".join(chat.unescape(s["text"]) for s in segments if s["loss"])
                conversation["loss_sha256"].update(learned.encode())
                conversation["loss_chars"] += len(learned)
                conversation["formatted_chars"] += len(formatted)
                conversation["in_order"] &= in_order
            yield pa.RecordBatch.from_pylist(done, schema)
        if conversation:
            yield pa.RecordBatch.from_pylist([row(conversation)], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("in_order", pa.bool_())])
    formatted = chat.format_conversations(turns).select("conv_id", "in_order", "segments")
    return formatted.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long, in_order boolean")


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives that hold equal payloads once, and report every record read back."""
    folder = f"{new_run_folder(spark, 'archives')}/warc"
    warc.write_archives(warc.records(warc.resolve_revisits(read_table(spark, base, "pages"))), folder)
    stored = warc.read_archives(spark, folder).select(
        "page_id", "record_type", "digest", "refers_to",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    responses = stored.where("record_type = 'response'").groupBy("digest").agg(
        F.first("payload_digest").alias("original_digest"), F.first("payload_bytes").alias("original_bytes"))
    revisit = F.col("record_type") == "revisit"
    return warc.join_spread(stored, responses, "digest", F.col("page_id")).select(
        "page_id",
        F.when(revisit, F.col("original_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("original_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from every document because they belong to a passage found more than once, and a digest of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return substrings.remove_repeated(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard.similar_documents(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document, and how like it those of an edited copy and of the next document are.

    The edited copy has the last quarter of the text replaced by the start of the next document.
    """
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = imatch.lexicon(docs)
    printed = docs.withColumn("print", imatch.fingerprint(F.col("text"), lexicon))
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    kept, added = F.left("text", F.col("n_chars").cast("int") - quarter), F.left(F.coalesce("next.text", F.lit("")), quarter)
    edited = imatch.with_next(printed, "doc_id", ("text", "print"), blocks).withColumn(
        "n_chars", F.length("text").cast("long")).withColumn("edited", F.concat(kept, added))
    compared = edited.withColumn("edited_print", imatch.fingerprint(F.col("edited"), lexicon))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        imatch.written(F.col("print")).alias("fingerprint"), imatch.written(F.col("edited_print")).alias("edited_fingerprint"),
        imatch.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        imatch.likeness(F.col("print"), F.col("next.print")).alias("near_next"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the tenth drawn to resemble them."""
    drawn = importance.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def infilled_documents(spark: SparkSession, base: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    cut = read_table(spark, base, "documents").select("doc_id", infill.infilled(F.col("text"), F.col("doc_id")).alias("cut"))
    return cut.select(
        "doc_id", F.col("cut.lines").alias("n"), "cut.form", "cut.prefix_chars", "cut.middle_chars",
        F.sha2("cut.output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("cut")), 256).alias("restored_sha256"))
