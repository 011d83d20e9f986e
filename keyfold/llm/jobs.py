"""Complete jobs over a folder of Parquet tables, with the parameters that they run with in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.alignment import align_tokens
from keyfold.llm.licenses import scan_licenses
from keyfold.llm.near_copies import near_copies
from keyfold.llm.phrase_index import find_benchmarks
from keyfold.llm.pieces import decode_pieces, encode_texts
from keyfold.llm.quality import COUNTS, judge_quality
from keyfold.llm.repeats import remove_repeats
from keyfold.llm.secret_scan import redact_secrets, scan_secrets
from keyfold.llm.severity import judge_severity
from keyfold.llm.surrogates import replace_personal_data
from keyfold.llm.url_rules import judge_urls
from keyfold.llm.warc import page_number, read_archives, write_archives
from keyfold.session import work_folder

URL_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]

#: A run of letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in `documents` that might be a secret, with its place and the forest's verdict."""
    found = scan_secrets(_table(spark, folder, "documents"))
    # an outer `inline` brings no filter on the array, which would work it out a second time
    found = found.select("doc_id", F.inline_outer("findings").alias("candidate", "start", "probability", "is_secret"))
    return found.filter("candidate is not null")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of each document: places of the base phrases, labels, and the highest confidence."""
    found = scan_licenses(_table(spark, folder, "documents"))
    base = F.filter("matches", lambda m: m.base)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base.word).alias("first_word"), F.array_max(base.word).alias("last_word"),
        labels(base).alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.col("matches.confidence")), F.lit(0.0)).alias("score"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(_table(spark, folder, "documents"), size=3, percent=90)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    return judge_severity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words or more of a benchmark item, and those items."""
    found = find_benchmarks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, its two best segmentations, and whether the ids give its text back."""
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(encoded, name="decoded").withColumn("restored", restored).drop("text", "decoded")


def pseudonymized(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data; set `spark.keyfold.surrogate.key` to a key of your own."""
    key = spark.conf.get("spark.keyfold.surrogate.key", "keyfold")
    return replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), key)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_quality(docs, _table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "probability")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus."""
    found = remove_repeats(_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over each other in each document."""
    found = align_tokens(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back, check every digest and list what they hold."""
    archives = write_archives(_table(spark, folder, "pages"), work_folder(spark, "archives"))
    found = read_archives(archives, payloads=False)
    sound = F.when(F.col("error").isNotNull(), F.raise_error(F.concat("archive", F.lit(": "), "error")).cast("long"))
    return found.select(
        sound.otherwise(page_number("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_number("refers_to").alias("refers_to"),
    )


def _identified(docs: DataFrame) -> DataFrame:
    """`docs` with `_id`: its `doc_id`, or for a row without one a number from its text."""
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), by_text))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, _table(spark, folder, "labels")).filter("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: that with the smallest id."""
    docs, columns = _identified(docs), docs.columns
    groups = near_copies(docs.select(F.col("_id").alias("doc_id"), "text"))
    firsts = groups.groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("component"), F.count("*").alias("rows"))
    kept = docs.join(firsts.filter("component = _id"), "_id")
    repeated = kept.filter("rows > 1").dropDuplicates(["_id", "text"])
    return kept.filter("rows = 1").unionByName(repeated).select(*columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item.

    An item of fewer words may stand in any text, so it counts only where such items make up over half of it.
    """
    docs, columns = _identified(docs), docs.columns
    kind = F.when(F.size(F.regexp_extract_all("text", F.lit(WORD), 0)) < 10, "short ").otherwise("long ")
    items = _table(spark, folder, "benchmark").select(F.concat(kind, F.col("item_id").cast("string")).alias("item_id"), "text")
    found = find_benchmarks(docs.select(F.col("_id").alias("doc_id"), "text"), items, size=10)
    copied = F.exists("items", lambda item: item.startswith("long ")) | (F.col("n_hit") * 2 > F.col("n_words"))
    hits = found.filter((F.col("n_hit") > 0) & copied).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(hits, "_id", "left_anti").select(*columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the ids of their pieces."""
    return encode_texts(docs)
