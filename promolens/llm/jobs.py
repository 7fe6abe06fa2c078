"""Jobs that run the corpus operators on a folder of ``documents``, ``embeddings`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import bpe, language, token_counts, warc
from promolens.llm.curve_packing import pack_by_hilbert_curve
from promolens.llm.embedding_dedup import find_near_duplicate_vectors
from promolens.llm.exact_dedup import find_exact_duplicates
from promolens.llm.near_dedup import find_near_duplicates
from promolens.llm.packed_matrices import write_packed
from promolens.llm.sharding import shuffle_into_shards
from promolens.llm.tokenizer import resolve_tokenizer_path
from promolens.session import scratch_folder

# Vocabulary files and their end-of-document token ids.
BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_END = 50256
WORD_BPE, WORD_BPE_END = "word_bpe_49k.json", 2

NUM_SHARDS = 40
_NUM_FOLDS = 5
_ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data``."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each embedding's link count, component and ``kept`` flag at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data, "embeddings"))


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0
    docs = read_table(spark, data, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    filters = language.train_filters(docs.filter("NOT held_out"))
    return language.identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _extract_page_id(metadata_col: str) -> Column:
    return F.regexp_extract(
        F.get(metadata_col, 0)["payload"].cast("string"), r"page-id: (\S+)", 1
    ).try_cast("long")


def archived_pages(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files under ``output``, read them back, and summarise each page's capture."""
    archives = warc.write_archives(
        read_table(spark, data, "pages"), output or scratch_folder(spark, "archives")
    )
    return warc.assemble_captures(warc.read_records(archives)).select(
        _extract_page_id("metadata").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record.record_type",
        _extract_page_id("original.metadata").alias("refers_to"),
        F.size("requests").alias("n_requests"),
    )


def bpe_round_trip(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE, tokenizers)
    encoded = bpe.encode_texts(read_table(spark, data, "documents"), tokenizer_path)
    return bpe.decode_ids(encoded, tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.hash_token_ids().alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences, returning each chunk with its token ids and their checksum."""
    chunks = pack_by_hilbert_curve(
        docs, resolve_tokenizer_path(WORD_BPE, tokenizers), WORD_BPE_END
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack related documents into 4096-token sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, data, "documents"), tokenizers).drop("ids")


def exact_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    duplicates = find_exact_duplicates(
        read_table(spark, data, "documents"), keep="largest"
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_lengths(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Count documents by token length, with the totals, quantile and truncated total at each length."""
    docs = read_table(spark, data, "documents")
    return token_counts.compute_suffix_sums(
        token_counts.length_histogram(
            docs, resolve_tokenizer_path(BYTE_BPE, tokenizers)
        )
    )


def document_shards(
    spark: SparkSession, data: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle. Shard row counts differ by at most one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(read_table(spark, data, "documents"), shards).select(
        "doc_id",
        (F.octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_matrices(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the documents as packed token id matrices under ``output`` and return each segment's position."""
    docs = read_table(spark, data, "documents")
    location = output or scratch_folder(spark, "token-matrices")
    return write_packed(
        docs, location, resolve_tokenizer_path(BYTE_BPE, tokenizers), BYTE_BPE_END
    ).drop("path")


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, data, "documents"))


JOBS = (
    embedding_duplicates,
    document_languages,
    archived_pages,
    bpe_round_trip,
    packed_pieces,
    exact_duplicates,
    token_lengths,
    document_shards,
    token_matrices,
    near_duplicates,
)
