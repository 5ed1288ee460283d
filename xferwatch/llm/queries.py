"""Each corpus operator applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import scratch_dir
from ..sources.tables import table
from . import (decontamination, exact_dedup, line_dedup, merkle, near_duplicates, packing, personal_data, secrets, sharding,
               token_files, toxicity, url_reputation, whitening)
from .spans import count_kind, spans_text

# The manual decisions about hosts, the longest of which wins.
URL_RULES = [
    url_reputation.UrlRule("org", "/", "allow"),
    url_reputation.UrlRule("example.org", "/es/", "block"),
    url_reputation.UrlRule("example.org", "/en/1", "block"),
    url_reputation.UrlRule("com", "/fr/", "allow"),
    url_reputation.UrlRule("com", "/de/", "block"),
]

SHARDS = 16

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document by near-equal word pairs; the smallest id of a class stays."""
    rule = near_duplicates.NearDuplicateRule(shingle_words=2)
    classes = near_duplicates.near_duplicate_classes(table(spark, folder, "documents"), rule)
    return classes.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                          F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many were dropped."""
    return line_dedup.drop_boilerplate(table(spark, folder, "documents")).select("doc_id", "source", "text", "lines_dropped")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, by equal texts apart from A-Z in upper case."""
    docs = table(spark, folder, "documents")
    rows = docs.select(F.col("doc_id").alias("id"), exact_dedup.text_digest(F.col("text")).alias("digest"))
    return (exact_dedup.dedup_against(rows, exact_dedup.build_index(rows))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, and its shard if one more were added."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return (sharding.with_slots(rows, "shard", ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by the manual rules, else by how many of its host's pages are thin."""
    return (url_reputation.judge_urls(table(spark, folder, "pages"), URL_RULES, bad=url_reputation.is_thin(F.col("html")))
            .select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "host_bad_rate"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document: known formats and random-looking strings."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.col("known_spans")
    return found.select(
        "doc_id", *(count_kind(known, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("secret_spans")).alias("spans"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stand in every document, and terms that would reveal them."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.col("known_spans")
    return found.select(
        "doc_id", *(count_kind(known, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("personal_spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def severity_labels(labels: DataFrame) -> DataFrame:
    """Grades from the yes-or-no labels: 0 clean, 1 toxic but well written, 2 toxic and poor."""
    return labels.where("toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxic severity of every document, and whether it is toxic."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(toxicity.training_sample(docs, severity_labels(table(spark, folder, "labels"))))
    return toxicity.expected_severity(docs, model).select(
        F.col("id").alias("doc_id"), "severity", "toxic_probability", (F.col("toxic_probability") >= 0.5).alias("toxic"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows of 1024 tokens, with lexical neighbours."""
    return packing.pack(table(spark, folder, "documents"))


def _hex(digest: str) -> Column:
    return F.lower(F.hex(digest)).alias(digest)


def merkle_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest, and whether it still leads to the root.

    To show that a changed row is noticed, the length of about every seventh document is
    altered before its proof is followed.
    """
    docs = table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.select("doc_id", "lang", merkle.record_digest(*fields).alias("leaf"),
                         F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars")).alias("n_chars"), "source", "text"
                         ).select("doc_id", "lang", "leaf", merkle.record_digest(*fields).alias("found"))
    proofs = merkle.build_manifest(leaves, "lang", ["doc_id", "leaf"], "leaf")
    folded = proofs.withColumns({"proof_sha256": merkle.proof_digest("witness"), "folded_root": merkle.folded_root("found", "witness")})
    return folded.select("doc_id", *(_hex(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 16) -> DataFrame:
    """The leading uncorrelated components of every embedding, and how well they do."""
    vectors = whitening.of_usual_length(whitening.integer_vectors(table(spark, folder, "embeddings"), "embedding"))
    distinct = vectors.select("x").distinct().checkpoint()
    model = whitening.fit(distinct)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    explained = model.variances / (model.variances.sum() or float("nan"))
    error = whitening.identity_error(distinct, model, components)
    return (whitening.whiten(vectors, model, components, "vec_id")
            .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(F.lit(explained[:components].tolist()), "place").alias("explained"),
                    F.lit(error).alias("identity_error")))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in the packed files, with a checksum of what they hold."""
    written = scratch_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), written)
    return token_files.read_token_files(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
