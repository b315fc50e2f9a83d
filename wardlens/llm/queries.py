"""Queries that run each corpus operator on its input table in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    struct,
)

from wardlens.llm.decontamination import flag_contamination
from wardlens.llm.language_id import identify_languages, train_language_model
from wardlens.llm.line_dedup import dedup_lines
from wardlens.llm.main_text import extract_main_text
from wardlens.llm.near_duplicates import near_duplicate_groups
from wardlens.llm.packing import pack_documents
from wardlens.llm.rows import text_bytes
from wardlens.llm.sharding import shuffle_into_shards
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.url_filter import apply_url_rules
from wardlens.llm.vector_search import quantise_embeddings, top_inner_products
from wardlens.sources.filesystem import is_file, total_bytes
from wardlens.sources.inputs import table_path

# Each rule is (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

CONTEXT_TOKENS = 4096
COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SHARDS = 40
ROW_OVERHEAD_BYTES = 16

_IDS = {
    "documents": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
    "benchmark": "item_id",
}
_TASK_BYTES = 2 * 1024 * 1024
_ROW_GROUP_BYTES = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table.

    A small single-file table may have only one row group, which Spark reads in a single task. Text is expensive to
    process, so such a table is repartitioned by id across cores and sorted within partitions for a deterministic order.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if (
        not is_file(spark, path)
        or not _TASK_BYTES <= (size := total_bytes(spark, path)) < _ROW_GROUP_BYTES
    ):
        return df
    num_partitions = min(spark.sparkContext.defaultParallelism, size // _TASK_BYTES + 1)
    return df.repartition(num_partitions, _IDS[name]).sortWithinPartitions(_IDS[name])


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabularies, as an argument or in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = spark.tvf.inline(array(*[struct(*map(lit, rule)) for rule in URL_RULES]))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules.toDF("host", "path", "verdict")).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    vocab_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        vocab_path,
        END_OF_DOCUMENT_ID,
        CONTEXT_TOKENS,
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with the size and checksum of the shuffled text.

    ``law`` indicates that shards are balanced by row count. ``grown_shard`` is null because a shuffle does not
    guarantee a row's assignment when a shard is added.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text"
    )
    return shuffle_into_shards(docs, SHARDS, stored=True).select(
        "doc_id",
        (_byte_length() + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", _byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines, and the number removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, reporting the matched item and how much of it overlaps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def _byte_length() -> Column:
    return octet_length(text_bytes()).cast("long")
