"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the last one kept and returns them with the same columns; the
last returns where each piece of a document goes. Between stages the documents are written out, so
a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm import jaccard, lines, packing, pii, tokencount, toxicity
from fleetstream.llm.storage import saved, stored


def _measured(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    model = toxicity.fit_on_labels(spark, docs, sf_dir)
    return toxicity.with_toxicity(docs, model, into="_toxicity").where("_toxicity < 0.5").drop(
        "_toxicity")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats. Every document stays."""
    return _measured(lines.drop_boilerplate(docs, F.col("source")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.keep_one(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and credentials replaced by their kind."""
    return _measured(pii.redact(pii.find_personal_data(docs, into="_spans"), spans="_spans").drop(
        "_spans"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sequence and offset of every document, or of each piece of a long one, in tokens."""
    scores = tokencount.fitted_scores(docs, tokencount.piece_file())
    counted = tokencount.with_token_counts(docs, scores, into="_tokens")
    # Near copies are gone by now, but masking may have made texts equal.
    return packing.pack(counted, F.col("_tokens"), F.col("source"), F.xxhash64("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ExitStack() as tables:
        for name, stage in STAGES[:-1]:
            docs = tables.enter_context(stored(stage(spark, docs, sf_dir), name.replace(" ", "-")))
        return saved(STAGES[-1][1](spark, docs, sf_dir))
