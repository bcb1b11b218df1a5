"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each writes its result before the next
reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import domain_mix, language, line_windows, packing, simhash
from accesslens.llm.queries import DOMAIN_WEIGHTS, END_OF_DOCUMENT
from accesslens.llm.staging import stored

#: Texts of a word or two and mere noise score less than this; nearly all others score over twice as much.
LEAST_SCORE = 0.4


def identify_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Collection[str] | None = None, least_score: float = LEAST_SCORE
) -> DataFrame:
    """Keep documents recognised as one of the ``wanted`` languages, and fill in ``lang`` where it is null.

    The languages are learned from the documents that have one; by default all
    of them are wanted. A text that resembles none of them by ``least_score``
    is dropped, as are null texts and those without a letter. If no document
    has a language, only these last ones go.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # The generator keeps the prediction from being made once for the filter and once for the column.
    found = docs.select(F.struct("*").alias("doc"), F.explode(F.array(language.language(F.col("text"), model))).alias("found"))
    kept = found.filter(F.col("found.lang").isin(*(wanted or model.languages)) & (F.col("found.score") >= least_score))
    filled = {"lang": F.coalesce("doc.lang", "found.lang").alias("lang")}
    return kept.select(*[filled.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated passages, and drop documents of which nothing is left."""
    cut = line_windows.drop_repeated_passages(docs)
    left = cut.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"(?U)\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that domains reach their target weights."""
    labels = domain_mix.domains_of(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rated = domain_mix.mixing_rates(docs, labels, DOMAIN_WEIGHTS)
    return rated.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece with its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer, END_OF_DOCUMENT))


STAGES = [
    ("language", identify_language),
    ("passages", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_domains),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
