"""Jobs that apply the training-data operators to whole tables of a folder.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url) are
Parquet files or folders.  Each job returns one row per document, page or
search hit, with digests in place of long values.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgspark.llm import (
    bpe,
    jaccard_join,
    mixing,
    neighbours,
    quality,
    ranked_search,
    repeats,
    secret_scan,
    suffix_lm,
    token_files,
    url_filter,
    vector_codes,
)
from ghgspark.session import new_work_dir
from ghgspark.sources.tables import table_path

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts per pattern, a digest of the patterns' spans and all spans."""
    docs = read(spark, root, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select(
        "doc_id",
        *map(count, secret_scan.KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def bpe_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary; digests of ids and decoded text."""
    file = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(read(spark, root, "documents"), file), file)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted on the labels that aren't held out."""
    docs = read(spark, root, "documents")
    scores = quality.score_quality(docs, quality.fit_quality(docs, read(spark, root, "labels")))
    keep = (F.col("score") >= quality.REJECT_BELOW).cast("int")
    return scores.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", keep.alias("predicted"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read(spark, root, "pages"), rules)


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back and list where each document lies, with a checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources to the target weights takes, and where they begin."""
    mixed = mixing.mix_sources(read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "slot")


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read(spark, root, "embeddings"), "vec_id % 20 = 0")


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; one id hash in seven keeps documents out of training."""
    docs = read(spark, root, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return suffix_lm.score_texts(docs, ~apart).withColumn("held_out", apart)


def jaccard_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return jaccard_join.link_documents(read(spark, root, "documents"), shingle_words=3, percent=90)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that occur again, as a digest."""
    cleaned = repeats.remove_repeats(read(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as four bytes, with its squared error and the error of all vectors with its label."""
    coded, books = vector_codes.compress_vectors(read(spark, root, "embeddings"))
    path = new_work_dir(spark, "vector-codes")
    coded.write.mode("overwrite").parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def ranked_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
