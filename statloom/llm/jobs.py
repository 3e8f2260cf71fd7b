"""Jobs over a data folder: each applies one operator to a whole table and returns its result per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import line_dedup, ngram_join, packing, personal_data, pieces, quality, secret_scan, token_files, toxicity, vector_dedup
from statloom.session import scratch_dir
from statloom.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return where each document's ids lie."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 90 % alike."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with what was measured."""
    return quality.judged(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus to pieces, decode it again, and return digests of ids and texts."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_documents(pieces.encode_documents(read_table(spark, data_dir, "documents"), model), model)
    return decoded.selectExpr("doc_id", "cast(size(ids) as long) n_tokens",
                              "sha2(array_join(cast(ids as array<string>), ' '), 256) ids_sha256", "sha2(text, 256) decoded_sha256")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *_digests([kind for kind, *_ in secret_scan.PATTERNS]))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels; the rest are held out."""
    held_out = F.expr("coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)")
    scores = toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.expr("cast(score >= 0.7 as int)").alias("predicted"))


def _digests(kinds: list[str]) -> list[Column]:
    """Counts per kind, a hash of the spans of these kinds, and all spans, from ``spans``."""
    base = F.filter("spans", lambda x: x["kind"].isin(kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long) n_{kind}") for kind in kinds]
    return [*counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")]


def boilerplate_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that a large share of its source's documents repeat."""
    return line_dedup.without_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "lines_dropped", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = [kind.name for kind in personal_data.KINDS]
    learned = "transform(spans, x -> struct(if(x.rule, x.kind, concat('learned_', x.kind)) as kind, x.start, x.end))"
    return found.withColumn("spans", F.expr(learned)).select("doc_id", *_digests(kinds))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    return vector_dedup.linked_vectors(read_table(spark, data_dir, "embeddings"))
