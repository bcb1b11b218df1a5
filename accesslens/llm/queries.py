"""Reports over the document, page and embedding tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    domain_mix,
    embedding_codes,
    html_text,
    language,
    line_windows,
    packing,
    personal_data,
    sharding,
    simhash,
    token_files,
    top_scores,
)
from accesslens.llm.staging import stored
from accesslens.operators.ordering import running_aggregate
from accesslens.session import fresh_path

#: In the tokenizer that the packing report uses, the id that ends a document.
END_OF_DOCUMENT = 2
#: The id that ends a document in token files.
END_OF_TEXT = 1
#: Wanted shares of tokens in the training mix; toxic text gets none.
DOMAIN_WEIGHTS = {"good": 0.8, "plain": 0.2}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities, sampling rate and copies of every document."""
    labels = domain_mix.domains_of(_table(spark, tables_dir, "labels"))
    rated = domain_mix.mixing_rates(_table(spark, tables_dir, "documents"), labels, DOMAIN_WEIGHTS)
    return rated.select("doc_id", "tokens", "shares", "rate", "copies")


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and keep mark of every embedding, at a cosine of 0.95."""
    return embedding_codes.linked_vectors(_table(spark, tables_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash (as hex digits) and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("item"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    return top_scores.top_scores(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document piece's place in training sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer, END_OF_DOCUMENT)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digests)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and ids in compressed token files, as read back from them."""
    path = fresh_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), tokenizer, END_OF_TEXT, path)
    read = token_files.read_tokens(spark, path)
    found = stored(read.select("part", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-digests")
    placed = running_aggregate(found, "n_tokens", "sum", ["doc_id"], name="start", block=F.col("part"))
    return placed.select("doc_id", F.coalesce("start", F.lit(0)).alias("start"), "n_tokens", "ids_crc32")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after later copies of repeated three-line passages are cut."""
    return line_windows.drop_repeated_passages(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    text = html_text.main_text(F.col("html"), html_text.fit_pages(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: base counts by kind, a digest of the base spans, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), personal_data.fit_personal_data(docs)).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(joined("found.base"), 256).alias("base_sha256"),
        joined("found.spans").alias("spans"),
    )
