"""Predefined jobs that each apply one operator to a full table and return row-level results.

``documents`` has columns ``doc_id``, ``text`` and ``lang``; ``pages`` has ``page_id``, ``url`` and
``html``. Large outputs, such as token ids, are reported as digests for easy comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.llm.bpe import BytePairEncoding
from fundsieve.llm.exact_dedup import mark_duplicates
from fundsieve.llm.html_extraction import main_text
from fundsieve.llm.language import train_language_model
from fundsieve.llm.packing import PackingConfig, pack_documents
from fundsieve.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, Cascade
from fundsieve.llm.secret_scan import DETECTORS, find_secret_spans
from fundsieve.llm.sharding import shard_documents
from fundsieve.llm.simhash import mark_near_duplicates
from fundsieve.llm.tables import read_corpus_table
from fundsieve.llm.texts import text_or_empty, utf8
from fundsieve.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from fundsieve.llm.vocabulary import tokenizer_path

N_SHARDS = 40
PACKING_CONFIG = PackingConfig(capacity=1024, end_id=2)
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
QUALITY_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    marked = mark_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return marked.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    marked = mark_duplicates(read_corpus_table(spark, data_dir, "documents"))
    hex_digest = F.translate(F.hex("digest"), "ABCDEF", "abcdef")
    return marked.withColumn("text_sha256", hex_digest).drop("digest")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs, N_SHARDS, link_by=[text_or_empty("text")]).select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + 16).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, stripping navigation, ads, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 1,024-token training sequences."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the ``packed_pieces`` columns plus each chunk's token ``ids``."""
    chunks = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_CONFIG)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page's URL using the standard site rules, falling back to the blocklist."""
    return classify_urls(pages.select("page_id", "url"), blocklist, SITE_RULES).drop(
        "url"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a third of the data held out.

    Documents with a null id are excluded from both the training and held-out sets.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prediction = train_language_model(docs.where(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the plaintext findings."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = docs.select("doc_id", find_secret_spans("text").alias("found"))
    plaintext_spans = F.filter("found", lambda span: span["under"] == "")

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
        ),
        F.sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding(spark, tokenizer_path(MULTILINGUAL_RANKS))
    docs = read_corpus_table(spark, data_dir, "documents")
    ids = F.col("coded.ids")
    return docs.select("doc_id", encoding.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes all rules.

    ``base_failed`` covers only the two rules every corpus needs: minimum length and repetition.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    result = Cascade(reported=QUALITY_COUNTS).tuned(docs).judge("text")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return (
        docs.select("doc_id", result.alias("verdict"))
        .select("doc_id", "verdict.*")
        .withColumns({"base_failed": base_failed, "kept": F.isnull("rejected_by")})
        .drop("rejected_by")
    )
