"""From raw documents to packed training sequences.

Every stage reads what the one before it kept:

1. toxic documents go;
2. of each group of near-duplicates one document stays;
3. personal data is masked in the texts;
4. documents are sampled so that sources, languages and topics are mixed evenly;
5. the rest is tokenized and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obligo.llm import grammar, mixing, packing, simhash, toxicity
from obligo.llm import personal_data as personal
from obligo.session import send_package


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is not toxic, judged by a model fitted on the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and their length brought up to date."""
    length = "n_chars" if "n_chars" in docs.columns else None
    return personal.mask_personal_data(docs, personal.train(docs), length_column=length)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with evened-out shares of sources, languages and topics."""
    described = mixing.describe(docs).checkpoint()
    topics = mixing.fit_topics(described)
    return mixing.mix_documents(docs, topics, mixing.plan_mixture(mixing.profile(described, topics)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents in training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("personal data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``.

    What a stage returns is written to the shared folder and read again, so a
    lost executor never costs more than one stage.
    """
    send_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = grammar.fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
