"""Entry points over the corpus tables: each takes a session and the folder that holds them, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (collocations, decontamination, host_rules, mixing, ngram_join, permutation_index, pieces, quality,
                             repeated_text, toxicity, whitening)
from marketframe.llm import main_text as page_text
from marketframe.llm import personal_data as private


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 for low quality, 1 for good but toxic, 2 for good texts."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether its quality is good enough to train on."""
    documents = _table(spark, folder, "documents")
    model = quality.train_quality(documents, quality_ratings(_table(spark, folder, "labels")))
    return quality.grade_documents(documents, model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; `held_out` marks those whose labels the model never saw."""
    documents, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = private.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda *kinds: F.array_join(F.transform(F.concat(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in private.KINDS],
                        F.sha2(listed(*private.KINDS), 256).alias("base_sha256"), listed(*private.KINDS, "secret").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all sources by weight, half as large again as the corpus."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def host_rules_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source are fit to keep."""
    return host_rules.judge_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return permutation_index.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def load_vocabulary(folder: str | None = None) -> pieces.PieceModel:
    """The piece vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return pieces.load_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document under merge-dropout, and whether they decode to its text."""
    model = load_vocabulary()
    decoded = pieces.decode_pieces(pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    return page_text.extract_main_text(pages, page_text.train_extractor(pages))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes that occur elsewhere, and the rest with its digest."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the sixteen strongest directions, each scaled to variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are passages of benchmark items, and a digest of the items' ids."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words go together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
