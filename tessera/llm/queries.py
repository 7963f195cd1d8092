"""The operators of this subpackage applied to whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_duplicates as near
from tessera.llm import decontamination, html_text, license_scan, line_dedup, mixing, packing, phrases, quality_rules, token_files, url_filter, warc
from tessera.llm.tokens import read_tokenizer
from tessera.session import new_workspace, read_table

TOKENIZER = "word_bpe_49k.json"

#: Hosts and path starts with a fixed verdict.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate component, from three-word shingles at 85 percent similarity."""
    return near.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base verdict and final verdict of each document's text."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"), good)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for each page's url."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back, with their digests and revisits."""
    archives = f"{new_workspace(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie within ten-word passages of benchmark texts."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), read_tokenizer(TOKENIZER))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as compressed token files and read back, with a checksum of each one's ids."""
    files = f"{new_workspace(spark, 'token-files')}/corpus"
    token_files.write_token_files(read_table(spark, folder, "documents"), files, read_tokenizer(TOKENIZER))
    return token_files.read_token_files(spark, files).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    named, plain = (html_text.train(html_text.labelled_pages(plain=plain)) for plain in (False, True))
    return html_text.extract_text(read_table(spark, folder, "pages"), named, plain).select("page_id", "url", "text", "n_chars")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with one line left of each group of near-duplicate lines."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def tightest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language whose words hold together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus, sources weighing 3, 1 and 2 in turn."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), (3, 1, 2))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
