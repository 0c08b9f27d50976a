"""Corpus jobs: each operator over its whole table, taking (spark, folder of tables)."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    chat_windows,
    collocations as phrases,
    decontamination,
    license_scan,
    line_quality,
    line_spread,
    main_text,
    merkle,
    piece_codec,
    simhash,
    token_counts,
    token_files,
    url_rules,
)
from tidewater.llm.columns import let
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.tables import read_table

#: Rules for the page table: verdict, host and path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document, with the share of each notice that it holds."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs).select("doc_id", "licenses")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page: page_id, url, text and its length in characters."""
    pages = main_text.extract_main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, base, "benchmark"))
    hits = decontamination.hit_words(F.col("leak"))
    found = found.select("doc_id", F.col("leak.n_words").alias("n_words"), hits.alias("n_hit"), F.col("leak.items").alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without lines that many sources share, and how many went."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return line_spread.remove_boilerplate(docs, removed="n_removed").select("doc_id", "text", "n_removed")


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Seeded piece ids of every document, and whether they decode to its very text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = docs.withColumn("piece_ids", piece_codec.encode_pieces(spark, F.col("text"), model, seed=1, key=F.col("doc_id")))
    same = piece_codec.decode_pieces(spark, F.col("piece_ids"), model).eqNullSafe(F.col("text"))
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), same.alias("lossless"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, max_bits=2)


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and read turns and learnt texts back from them."""

    def turn_line(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def digest(turns: Column) -> Column:
        whole = F.array_join(F.transform(turns, turn_line), "")
        return F.struct(F.size(turns).cast("bigint").alias("n"), F.sha2(whole, 256).alias("sha"))

    def loss_digest(loss: Column) -> Column:
        return F.struct(F.length(loss).cast("bigint").alias("n"), F.sha2(loss, 256).alias("sha"))

    sizes = F.transform("windows", lambda w: F.length(w["text"]))
    made = chat_windows.chat_windows(conversations).select(
        "conv_id",
        let(chat_windows.read_turns(F.col("windows")), digest).alias("turns"),
        let(F.array_join(chat_windows.read_loss(F.col("windows")), ""), loss_digest).alias("loss"),
        F.aggregate(sizes, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("formatted_chars"),
    )
    return made.select(
        "conv_id",
        F.col("turns.n").alias("n_turns"),
        F.col("turns.sha").alias("turns_sha256"),
        F.col("loss.n").alias("loss_chars"),
        F.col("loss.sha").alias("loss_sha256"),
        "formatted_chars",
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return line_quality.assess(docs).select("doc_id", *(f"quality.{n}" for n in names))


def paragraph_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document and of each of its lines, from one encoding of the whole."""
    docs = read_table(spark, base, "documents").select("doc_id", F.split("text", "\n").alias("lines"))
    found = docs.select("doc_id", token_counts.section_tokens(spark, F.col("lines"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("line_tokens"))
    total = F.aggregate("line_tokens", F.lit(0).cast("bigint"), lambda t, n: t + n)
    return found.select("doc_id", total.alias("n_tokens"), "line_tokens")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return phrases.collocations(read_table(spark, base, "documents"))


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to files in order of document ids, and read back where each starts, its length and a checksum."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid4()}"
    token_files.write_token_files(read_table(spark, base, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    stored = token_files.read_token_files(spark, path)
    checksum = token_files.ids_crc32(F.col("ids"))
    return stored.select("doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), checksum.alias("ids_crc32"))


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """A Merkle proof for every document, checked against one copy in three whose capitals are changed."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    digest, shown = merkle.record_digest(*fields, "text"), merkle.record_digest(*fields, text)
    made = merkle.manifest(docs, digest, keep={"shown": shown})
    folded = made.withColumn("folded_root", merkle.fold(F.col("shown"), F.col("proof")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
