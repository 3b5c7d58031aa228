"""Queries that run each operator on a full table in a data directory, returning hashes in place of large outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.llm import chat, warc
from latebird.llm.bpe import BytePairCodec, read_ranks
from latebird.llm.corpus import (
    read_corpus_table,
    repartition_if_small,
    get_tokenizer_path,
)
from latebird.llm.exact_dedup import find_exact_duplicates
from latebird.llm.language import fit_language_model, identify_language
from latebird.llm.line_dedup import dedup_lines
from latebird.llm.main_text import main_text
from latebird.llm.near_dedup import find_near_duplicates
from latebird.llm.neighbours import build_index
from latebird.llm.packing import pack
from latebird.llm.pieces import tokenize_into_pieces
from latebird.llm.tiles import SimilarityConfig
from latebird.sources.storage import resolve_output_folder

# DuckDB equivalent of ``exact_duplicate_documents``.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def audit_chat_formatting(
    turns_df: DataFrame, template: chat.Template = chat.INSTRUCT
) -> DataFrame:
    """Format conversations, then hash the turns and the loss-contributing text parsed back from the output."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = chat.format_conversations(turns_df, template).withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learnt": template.unescape(F.array_join(loss_texts, "")),
        }
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(learnt)) AS loss_chars",
        "sha2(learnt, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "in_order",
        "is_finished",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, then hash the token ids and the decoded text."""
    codec = BytePairCodec(
        spark, read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    )
    docs_df = repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs_df.withColumn("coded", codec.round_trip("text")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return pack(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict the language of every document."""
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    prediction = identify_language(
        spark, fit_language_model(df.filter("NOT held_out")), "text"
    )
    predictions_df = repartition_if_small(df.drop("lang")).withColumn(
        "verdict", prediction
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.spans",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a word-bigram Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = repartition_if_small(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    articles_df = pages_df.select("page_id", "url", main_text("html").alias("text"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    return build_index(read_corpus_table(spark, data_dir, "embeddings")).search(
        F.col("vec_id") % 20 == 0
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the capture metadata."""
    folder = resolve_output_folder(spark, output)
    warc.write_archives(
        warc.build_page_chunks(read_corpus_table(spark, data_dir, "pages")), folder
    )
    return warc.resolve_page_captures(warc.read_archives(spark, folder))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of identical documents, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
