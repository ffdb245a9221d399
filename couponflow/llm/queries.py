"""The corpus operators applied to whole tables.

``tables_dir`` holds one Parquet table each of ``documents``, ``benchmark``, ``labels``, ``pages`` and
``embeddings``.  Every query reads all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.llm import (
    credentials,
    decontamination,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    pii,
    quality,
    toxicity,
    url_filter,
    web_archive,
)
from couponflow.llm.labelled import held_out
from couponflow.llm.spans import count_of, listed
from couponflow.llm.storage import discard, written
from couponflow.plans import workspace

SECRET_KINDS = ("assign", "access", "hex")
PERSONAL_KINDS = ("email", "ip", "card", "phone")
PHRASE_LABELS = ("gpl", "apache", "cc-by", "mit")
#: Parts of domains and paths that are allowed or blocked, whatever their hosts are called.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
#: Words in the names of hosts whose pages are of no use.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _digest(findings: Column) -> Column:
    return F.sha2(listed(findings), 256)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of the usual kinds its text holds, and where all of them are."""
    found = credentials.find_secrets(read(spark, tables_dir, "documents"))
    order = F.array(*map(F.lit, SECRET_KINDS))
    usual = F.array_sort(
        F.transform(
            F.filter("findings", lambda f: f["kind"].isin(*SECRET_KINDS)),
            lambda f: F.struct(
                f["start"].alias("start"), F.array_position(order, f["kind"]).alias("rank"), f["end"].alias("end"), f["kind"].alias("kind")
            ),
        )
    )
    everything = F.array_sort(F.transform("findings", lambda f: F.struct(f["start"], f["kind"], f["end"])))
    return found.select(
        "doc_id",
        *[count_of(F.col("findings"), k).alias(f"n_{k}") for k in SECRET_KINDS],
        _digest(usual).alias("base_sha256"),
        listed(everything).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many personal data of the usual kinds its text holds, where all of them are,
    and the highest score among them."""
    found = pii.find_personal_data(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("findings"), k).alias(f"n_{k}") for k in PERSONAL_KINDS],
        _digest(F.filter("findings", lambda f: f["kind"].isin(*PERSONAL_KINDS))).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        F.array_max("findings.score").alias("top_score"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its licences, where their names stand, and how complete the best notice is."""
    found = licenses.find_licenses(read(spark, tables_dir, "documents"))
    named = F.filter("places", lambda p: p["named"] & p["label"].isin(*PHRASE_LABELS))
    found = found.select("*", named.alias("named"))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").cast("long").alias("first_word"),
        F.array_max("named.word").cast("long").alias("last_word"),
        joined(F.col("named")).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item, its place and how much of it agrees."""
    found = decontamination.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.drop("text_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut into pieces and packed into sequences of 1,024 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def _classified(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
        *[c for c in scores.columns if c not in ("doc_id", "score")],
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability that its text is toxic, with the labelled examples behind it."""
    docs = read(spark, tables_dir, "documents")
    examples = toxicity.fit_toxicity(docs, read(spark, tables_dir, "labels"))
    return _classified(toxicity.score_toxicity(docs, examples), 0.7)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability that its text is of good quality."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    network = quality.fit_quality(docs, read(spark, tables_dir, "labels"))
    return _classified(quality.score_quality(docs, network).select("doc.doc_id", "score"), 0.5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near copies: at least 85 % of all three-word shingles in common."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), width=3, percent=85)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its record in a WARC archive of all pages, as the archive's capture index lists it."""
    folder = workspace.run_dir(spark, "web-archive")
    archive, index = os.path.join(folder, "archive"), os.path.join(folder, "index")
    web_archive.write_archive(read(spark, tables_dir, "pages"), archive)
    captures = written(web_archive.read_captures(spark, archive), "captures")
    web_archive.write_index(captures, index)
    discard(captures)
    return web_archive.all_captures(spark, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, its five nearest others by cosine."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether its URL is allowed: by the longest rule that fits it, else unless its host has an unwanted
    word in its name."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    unwanted = pages.select(host.alias("key")).where(F.col("key").rlike(rf"(^|[.-])({'|'.join(UNWANTED_WORDS)})([.-]|$)"))
    rules = lambda urls: spark.createDataFrame([(u,) for u in urls], "key string")
    found = url_filter.match_lists(
        pages, {"allowed": rules(ALLOWED_URLS), "blocked": rules(BLOCKED_URLS), "unwanted": unwanted}
    )
    length = lambda c: F.coalesce(F.length(c), F.lit(0))
    allowed = length("allowed") > length("blocked")
    rule = F.when(allowed, F.col("allowed")).otherwise(F.col("blocked"))
    block = ~allowed & (F.col("blocked").isNotNull() | F.col("unwanted").isNotNull())
    return found.select(
        "page_id", "host", "path", rule.alias("rule"), F.when(block, "block").otherwise("allow").alias("verdict")
    )
