"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, root)``, reads whole tables under ``root`` and
returns one digest row per document, vector or piece, which a later run can be
compared with.  The operators themselves return texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.llm import (alignment, grammar, metric_tree, mixing, packing, quality, secrets, sharding, simhash, syncmers,
                        toxicity)
from obligo.llm import personal_data as personal
from obligo.session import send_package


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table; also makes sure that executors can import the operators."""
    send_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def joined(spans):
    """Column: spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def counted(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of pattern spans, all spans."""
    docs = table(spark, root, "documents")
    found = personal.find_personal_data(docs, personal.train(docs))
    base = F.filter("spans", lambda s: s.base)
    return found.select("doc_id", *[counted(base, kind) for kind in personal.KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def secret_strings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of pattern spans, all spans."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate((*secrets.KINDS, secrets.ADDED_KIND))
                          for x in (kind, i)])
    ordered = F.transform(
        F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
            s.start.alias("start"), rank[s.kind].alias("rank"), s.end.alias("end"), s.kind.alias("kind")))),
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return found.select("doc_id", *[counted(F.col("base"), kind) for kind in secrets.KINDS],
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(ordered).alias("spans"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, of its edited text, and their likeness."""
    return syncmers.fingerprint_documents(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, digest each document's ids."""
    files = grammar.write_token_files(table(spark, root, "documents"), grammar.fresh_folder(spark, "token-files"))
    return grammar.token_digest(files)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of the packed training sequences, with a checksum for its ids."""
    pieces = packing.pack_documents(table(spark, root, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = table(spark, root, "documents")
    return toxicity.score_severity(docs, toxicity.train(docs, table(spark, root, "labels")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return metric_tree.top_k(table(spark, root, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance of good quality of every document, by both views and together."""
    docs = table(spark, root, "documents")
    described = quality.describe(docs).checkpoint()
    return quality.score_quality(described, quality.train(docs, described, table(spark, root, "labels")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Chance of every document in the mixture of sources, languages and topics, and the draw."""
    described = mixing.describe(table(spark, root, "documents")).checkpoint()
    profiled = mixing.profile(described, mixing.fit_topics(described)).checkpoint()
    return mixing.sample_profile(profiled, mixing.plan_mixture(profiled))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut every document, with a digest of the token groups."""
    found = alignment.align_tokens(table(spark, root, "documents"), hashed=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, in eight shards of near equal bytes with equal texts together."""
    docs = table(spark, root, "documents")
    return sharding.assign_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
