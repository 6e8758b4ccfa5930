"""Reports of the corpus operators: one row per document or query of a data folder.

Each takes the session and a folder that holds the tables ``documents``
(doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scorecard.llm import byte_pairs, collocations, decontaminate, language_id, near_duplicates, nearest_neighbours, packing, quality, secret_scan, token_counts, token_store, toxicity, vector_codes
from scorecard.llm.samples import remainder
from scorecard.llm.tokens import load
from scorecard.operators.joins import null_safe_join
from scorecard.session import new_work_dir
from scorecard.sources.tables import read_table, replace_table, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return load(os.path.join(os.environ["TOKENIZER_DIR"], name))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in runs of ten words of a benchmark item, and which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, data_dir, "benchmark"))
    hits = decontaminate.hit_words(F.col("passages"))
    items = F.col("passages.items")
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        hits.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each known form, and the places of all secrets."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.KNOWN))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, secret_scan.KNOWN), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes, its tokens, and whether it has more than 512 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_tokens", token_counts.token_count(docs, _tokenizer("byte_bpe_50k.json"), F.col("text")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its toxicity score, by a model fitted to the labelled documents that aren't held out."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), remainder("doc_id", 5) == 0
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_on(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its likeliest language, by a model of the documents that aren't held out."""
    docs, held_out = _table(spark, data_dir, "documents"), remainder("doc_id", 4) == 2
    trees = language_id.fit_on(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(docs, trees, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its quality score, by a model fitted to the labelled documents that aren't held out."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), remainder("doc_id", 5) == 0
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    model = quality.fit_on(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a store in the order of doc_id, and report each document as read back."""
    path = new_work_dir(spark, "token-store")
    token_store.write(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    read = token_store.read_all(spark, path)
    return read.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the smallest doc_id of its near-duplicate group, and whether it is that document."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for each vector whose vec_id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of tokens, a hash of their ids, and a hash of the text decoded from them."""
    ranks = byte_pairs.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(encoded, ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector its code and error, the error of all vectors with its label, and a hash of the codebooks."""
    codes, codebooks = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    stored = replace_table(codes, new_work_dir(spark, "vector-codes"))
    per_label = stored.groupBy("label").agg(F.sum("error").alias("label_error"))
    entries = F.array_sort(F.collect_list(F.struct("part", "entry", "components")))
    numbers = F.flatten(F.transform(entries, lambda e: e["components"])).cast("array<string>")
    books = codebooks.groupBy("size").agg(F.sha2(F.array_join(numbers, ","), 256).alias("codebooks_sha256"))
    joined = null_safe_join(stored, per_label, ["label"]).join(F.broadcast(books), "size")  # one row per length of vectors
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most closely bound phrases of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
