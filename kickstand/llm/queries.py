"""Entry points that run each corpus job with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.chat_template import (
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from kickstand.llm.decontamination import find_contamination
from kickstand.llm.language_id import identify_languages, train_language_model
from kickstand.llm.near_duplicates import group_near_duplicates
from kickstand.llm.quality_rules import BASE_POLICY, apply_policy, write_quality_metrics
from kickstand.llm.reply_trees import build_linear_branches
from kickstand.llm.sharding import assign_shards
from kickstand.llm.tables import read_table
from kickstand.llm.tiered_packing import PackingConfig, pack_in_tiers
from kickstand.llm.token_counts import count_tokens
from kickstand.llm.token_matrices import MatrixFormat, write_token_matrices
from kickstand.llm.tokenizer import TokenizerFile
from kickstand.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from kickstand.runtime import scratch_folder, repartition_small_input

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
PACKED_END_ID = 1
SHARDS = 40
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Every partition ends with a partially filled sequence, so avoid very small partitions.
_MIN_PACKING_PARTITION_BYTES = 2 << 20


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its outcome under the base and current policy."""
    metrics = write_quality_metrics(
        _read_documents(spark, data_dir), scratch_folder(spark, "ledger")
    )
    results = apply_policy(metrics).withColumn(
        "base_failed", ~BASE_POLICY.keeps(metrics.failed_bits)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    first_cols = ("doc_id", *count_cols, "base_failed", "kept")
    return results.select(
        *first_cols, *(name for name in results.columns if name not in first_cols)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item and its position."""
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), items).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of all documents, holding out a quarter of them from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as rows of 2,048 token ids, and read them back from the output files."""
    docs = repartition_small_input(
        read_table(spark, data_dir, "documents"), _MIN_PACKING_PARTITION_BYTES
    )
    matrix_format = MatrixFormat(TokenizerFile.read(TRAINING_TOKENIZER), END_OF_TEXT_ID)
    return write_token_matrices(docs, scratch_folder(spark, "matrices"), matrix_format)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards of similar byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on a URL rule or its host's links."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), TokenizerFile.read(COUNTING_TOKENIZER)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one text, with the spans that contribute to the training loss."""
    return _format_turns(read_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash the resulting turns and loss text."""
    formatted = _format_turns(turns)
    parsed = formatted.select(
        "conv_id",
        parse_turns(formatted.formatted).alias("turns"),
        extract_loss_text(formatted.formatted, formatted.loss_spans).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    grouped = group_near_duplicates(_read_documents(spark, data_dir))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens.

    Returns one row per document chunk, with its position, checksum and token ids.
    """
    config = PackingConfig(TokenizerFile.read(TRAINING_TOKENIZER), PACKED_END_ID)
    return pack_in_tiers(
        repartition_small_input(docs, _MIN_PACKING_PARTITION_BYTES), config
    ).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "window", "step_id", "worker", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def _format_turns(turns: DataFrame) -> DataFrame:
    return build_linear_branches(turns, then=format_conversations)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))
